"""Outlier removal and its effects."""
