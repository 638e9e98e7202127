"""Incremental data quality checks built on Structured Streaming."""
