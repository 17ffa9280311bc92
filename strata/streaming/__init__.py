"""Structured Streaming jobs: incremental file ingestion, flows, windows,
enrichment and micro-batch writers."""
