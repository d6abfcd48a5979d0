"""Structured Streaming jobs that keep counts, counters and scores up to date between rollovers."""
