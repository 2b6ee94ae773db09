"""Spark jobs that publish, ingest, audit and analyse a stream of sales transactions."""

__version__ = "0.1.0"
