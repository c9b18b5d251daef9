"""Structured Streaming versions of the running aggregates."""
