"""Structured Streaming jobs over the review feed as it arrives."""
