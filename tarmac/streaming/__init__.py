"""Structured Streaming jobs over the landing area of raw sale lines."""
