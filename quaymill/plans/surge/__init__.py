"""Surge prediction: training, evaluation, forecasting and score metrics."""
