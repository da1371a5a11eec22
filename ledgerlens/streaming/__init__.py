"""Structured Streaming jobs: ingest, de-duplication, hourly counts and latest-state merges."""
