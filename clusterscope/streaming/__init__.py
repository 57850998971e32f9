"""Structured Streaming jobs over arriving connection records and landed feed files."""
