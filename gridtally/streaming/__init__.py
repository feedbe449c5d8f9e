"""Structured Streaming jobs: ingest, once-per-post ingest, the raw archive,
JDBC export and hourly summaries maintained from the stream."""
