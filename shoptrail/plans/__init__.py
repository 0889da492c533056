"""Whole jobs: cleaning, refresh, storage, reconciliation, dashboard, and one
``(spark, folder)`` entry point per query in ``shoptrail.plans.jobs``."""
