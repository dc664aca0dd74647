"""Structured Streaming jobs: capture, scoring, running counts, de-duplication."""
