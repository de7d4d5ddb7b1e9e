"""Structured Streaming jobs over the passage message feed."""
