"""Structured Streaming jobs built on the batch operators. Late-arriving rows are never dropped for being late."""
