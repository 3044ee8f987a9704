"""Hourly demand series per zone, and their forecasting features."""
