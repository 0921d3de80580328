"""Structured Streaming jobs over arriving transaction records and files."""
