"""Structured Streaming jobs that process new files as they arrive in the input tables."""
