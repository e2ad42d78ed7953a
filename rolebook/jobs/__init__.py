"""Batch jobs that modify a stored contact table."""
