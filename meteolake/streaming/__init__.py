"""Structured Streaming jobs over landed readings and response files."""
