"""Structured Streaming jobs for the change logs, the change feed and search requests."""
