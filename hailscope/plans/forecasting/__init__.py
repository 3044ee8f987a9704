"""Forecasts and other fitted models."""
