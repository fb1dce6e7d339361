"""Structured Streaming jobs over the delivered usage feed."""
