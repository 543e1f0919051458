"""Operators for publishing posts and checking their quality."""
