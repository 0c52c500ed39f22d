"""Structured Streaming jobs that keep counts, the index and query answers current."""
