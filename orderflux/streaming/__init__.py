"""Structured Streaming jobs: checkpointed ingestion and stream monitors."""
