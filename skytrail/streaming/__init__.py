"""Structured Streaming jobs over the flight feed."""
