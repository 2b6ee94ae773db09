"""Ingestion from the topic into the store."""
