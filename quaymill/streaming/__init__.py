"""Structured Streaming jobs. They never drop late data and can be stopped and restarted at any point."""
