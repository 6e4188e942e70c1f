"""Structured Streaming jobs: staging ingest and continuously updated aggregates."""
