"""Structured Streaming jobs: report ingestion and feed monitors."""
