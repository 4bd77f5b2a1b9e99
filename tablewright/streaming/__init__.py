"""Structured Streaming jobs: incremental file ingest and per-batch work."""
