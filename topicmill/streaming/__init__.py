"""Restartable Structured Streaming steps that incrementally update stored results."""
