"""Structured Streaming jobs over landed feeds."""
