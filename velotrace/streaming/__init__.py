"""Structured Streaming versions of the daily jobs."""
