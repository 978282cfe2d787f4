"""Structured Streaming jobs: line ingest and running statistics with restartable state."""
