"""Structured Streaming jobs over landed provider responses."""
