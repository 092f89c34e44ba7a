"""Structured Streaming jobs that incrementally update graph tables."""
