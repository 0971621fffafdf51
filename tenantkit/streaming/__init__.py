"""Structured Streaming jobs: status events, catalog change logs and listing pages as streams."""
