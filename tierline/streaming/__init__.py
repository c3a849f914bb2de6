"""Structured Streaming jobs over landing order lines."""
