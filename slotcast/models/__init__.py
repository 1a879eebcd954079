"""Forecasting and clustering models, with training and scoring utilities."""
