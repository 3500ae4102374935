"""Structured Streaming jobs over the live message feed."""
