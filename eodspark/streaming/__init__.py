"""Structured Streaming jobs: insert-only bar ingest and incremental enrichment."""
