"""Structured Streaming jobs over tracker extracts."""
