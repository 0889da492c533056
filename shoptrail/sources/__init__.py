"""Readers and writers at the edges of the jobs: tables, CSV files, landed text, the topic."""
