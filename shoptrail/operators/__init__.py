"""DataFrame-to-DataFrame operators: parsing, filters, marts, profiles, sampling and reports."""
