"""Restartable Structured Streaming jobs for incoming rating files and the rating feed."""
