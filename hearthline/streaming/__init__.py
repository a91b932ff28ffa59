"""Structured Streaming jobs that keep logs, counters and drift windows up to date."""
