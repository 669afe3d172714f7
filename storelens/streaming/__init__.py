"""Structured Streaming jobs: delivery ingestion and daily live revenue."""
