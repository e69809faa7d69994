"""Structured Streaming versions of the dashboard's running counts."""
