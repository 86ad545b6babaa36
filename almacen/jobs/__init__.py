"""Runnable jobs: each takes a session and a raw landing folder and returns its result."""
