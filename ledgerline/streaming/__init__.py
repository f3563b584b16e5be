"""Structured Streaming jobs over export batches as they land."""
