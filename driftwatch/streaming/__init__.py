"""Structured Streaming jobs. Each resumes from its output directory and returns cumulative results."""
