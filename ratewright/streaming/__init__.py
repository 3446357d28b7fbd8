"""Structured Streaming jobs that count each row exactly once despite late data, duplicates and restarts."""
