"""Structured Streaming jobs that keep bronze, current-state and mart tables up to date."""
