"""Structured Streaming jobs over arriving source files."""
