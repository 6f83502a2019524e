"""Structured Streaming jobs over the rides topic."""
