"""Structured Streaming jobs: file-source ingestion, windowed alert feeds and micro-batch
upserts that keep stored tables equal to their batch definitions."""
