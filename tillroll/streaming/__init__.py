"""Structured Streaming jobs over arriving order and line rows."""
