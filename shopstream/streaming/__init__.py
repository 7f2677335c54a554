"""Structured Streaming jobs and their idempotent parquet sinks."""
