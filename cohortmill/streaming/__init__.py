"""Structured Streaming versions of the curation, merge and monitoring jobs."""
