"""Aggregates over the three box logs."""
