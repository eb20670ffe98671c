"""Structured Streaming jobs: feed drops and the request log as they land."""
