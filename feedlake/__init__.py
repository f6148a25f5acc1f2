"""Spark jobs that ingest, store, search and monitor paper, code, news and DNS feeds."""

__version__ = "0.1.0"
