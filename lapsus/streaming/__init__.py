"""Structured Streaming jobs over the queue, verifier answers and shop tables."""
