"""Structured Streaming jobs keeping each park's live records current."""
