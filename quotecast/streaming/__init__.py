"""Structured Streaming jobs over the live quote topic."""
