"""Shared helpers for the training-data operators."""
