"""Structured Streaming jobs over landed request log files."""
