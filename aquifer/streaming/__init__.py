"""Structured Streaming versions of the collector's jobs, over landed files."""
