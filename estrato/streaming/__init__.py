"""Structured Streaming jobs over the event feed: landing, cleaning, hourly counts and the
current-state table."""
