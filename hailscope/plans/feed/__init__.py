"""Batch processing of the trip feed."""
