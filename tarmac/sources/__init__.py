"""Readers and writers for the raw extracts and published tables."""
