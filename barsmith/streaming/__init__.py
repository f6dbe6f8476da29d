"""Structured Streaming jobs: ingest landed fetches and keep derived tables current."""
