"""Structured Streaming jobs over the point stream and the summary feed."""
