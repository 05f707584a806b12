"""Structured Streaming jobs over arrival files landing in a folder."""
