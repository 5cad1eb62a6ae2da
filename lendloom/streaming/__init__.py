"""Structured Streaming jobs that keep features, scores and alerts up to date."""
