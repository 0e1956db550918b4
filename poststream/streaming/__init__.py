"""Structured Streaming jobs: routing, scoring to the index, windowed counts,
periodic re-clustering and the daily upsert table."""
