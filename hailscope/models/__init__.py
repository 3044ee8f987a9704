"""Forecasting and other fitted models.

Forecasting models read the hourly series from ``operators.series`` and use a time-based split: hours
before ``cutoff`` are used for training, and later hours are used only for prediction.
"""
