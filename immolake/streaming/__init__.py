"""Structured Streaming jobs over the raw listing feed."""
