"""Structured Streaming jobs over the serve log."""
