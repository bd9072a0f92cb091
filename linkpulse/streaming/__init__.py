"""Structured Streaming jobs over the click topic and the redirect request stream."""
