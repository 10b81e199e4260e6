"""Structured Streaming jobs over the line change feed and the clock."""
