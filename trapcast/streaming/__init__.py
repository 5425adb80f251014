"""Structured Streaming and incremental jobs with exactly-once batch output."""
