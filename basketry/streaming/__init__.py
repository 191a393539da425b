"""Structured Streaming versions of the review and behaviour jobs."""
