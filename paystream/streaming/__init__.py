"""Structured Streaming jobs over the payment topic."""
