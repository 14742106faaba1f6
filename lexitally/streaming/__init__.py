"""Structured Streaming jobs over the document tree listing and the message feed."""
