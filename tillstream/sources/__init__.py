"""Data sources and sinks: topics, document stores and Parquet tables."""
