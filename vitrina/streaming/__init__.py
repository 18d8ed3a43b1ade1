"""Incremental and Structured Streaming jobs that keep dashboard tables current."""
