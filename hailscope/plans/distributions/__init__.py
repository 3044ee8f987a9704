"""The distributions of distance, duration and fare."""
