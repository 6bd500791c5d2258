"""Structured Streaming jobs that keep history, statistics and baskets up to date."""
