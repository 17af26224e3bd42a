"""Structured Streaming jobs: scoring on arrival and live feature statistics."""
