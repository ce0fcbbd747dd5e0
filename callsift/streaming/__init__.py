"""Incremental jobs with exactly-once processing across restarts."""
