"""Structured Streaming jobs over the hourly export and the daily station feed."""
