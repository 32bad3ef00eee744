"""Structured Streaming jobs over relay batches as they land."""
