"""Structured Streaming jobs: live metrics, repeatable sinks, landing and ingestion."""
