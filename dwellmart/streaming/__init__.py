"""Structured Streaming jobs that process pages and records as they arrive."""
