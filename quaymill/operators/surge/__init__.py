"""Training data, the surge model and its metrics."""
