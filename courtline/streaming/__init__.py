"""Structured Streaming jobs that process incoming snapshots, quotes, pages and results."""
