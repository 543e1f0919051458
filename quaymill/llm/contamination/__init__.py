"""Benchmark contamination detection for training data."""
