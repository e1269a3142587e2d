"""Structured Streaming jobs fed by bar loads as they land."""
