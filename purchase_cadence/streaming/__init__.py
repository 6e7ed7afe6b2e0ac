"""Structured Streaming jobs that update stored tables incrementally and resume with exactly-once semantics."""
