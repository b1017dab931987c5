"""Structured Streaming jobs: resumable payload ingest and live scoring."""
