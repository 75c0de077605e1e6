"""Structured Streaming jobs: ingest, clean, detect, and live rollups."""
