"""Structured Streaming jobs over the service's live message and connection streams."""
