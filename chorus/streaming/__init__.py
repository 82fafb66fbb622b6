"""Structured Streaming jobs over the message log and export files."""
