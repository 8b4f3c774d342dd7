"""Structured Streaming jobs over arriving dump files and request logs."""
