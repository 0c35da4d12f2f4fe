"""Structured Streaming jobs that incrementally update tables as new data arrives."""
