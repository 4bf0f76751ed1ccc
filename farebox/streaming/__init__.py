"""Structured Streaming versions of the cleaning and aggregation jobs."""
