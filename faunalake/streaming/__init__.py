"""Structured Streaming jobs that incrementally update tables as crawls and loads arrive."""
