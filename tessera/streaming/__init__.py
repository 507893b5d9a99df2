"""Structured Streaming jobs over the link change stream and coordinate line files."""
