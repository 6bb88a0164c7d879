"""Structured Streaming jobs with exactly-once guarantees across restarts."""
