"""Structured Streaming jobs that incrementally update a result table."""
