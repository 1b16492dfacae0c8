"""Structured Streaming jobs that update stored tables and models with exactly-once semantics."""
