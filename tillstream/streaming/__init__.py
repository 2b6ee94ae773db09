"""Checkpointed Structured Streaming jobs: ingestion, the synthetic feed and live result tables."""
