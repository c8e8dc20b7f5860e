"""Structured Streaming jobs: topic ingest, windowed metrics, sessions and file watches."""
