"""Structured Streaming jobs that keep rollups current as order lines arrive."""
