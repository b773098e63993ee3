"""Structured Streaming jobs over the message log."""
