"""Structured Streaming jobs. Late-arriving data is never dropped for being late."""
