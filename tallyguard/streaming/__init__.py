"""Structured Streaming jobs: file ingest, live tables and real-time alerts."""
