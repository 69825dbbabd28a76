"""Structured Streaming jobs that keep counts current while lines arrive."""
