"""Structured Streaming jobs over the edge feed and the profile request log."""
