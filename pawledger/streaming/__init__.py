"""Structured Streaming jobs that keep clinic tables current as records arrive."""
