"""Batch jobs that move sales between topics, stores and tables."""
