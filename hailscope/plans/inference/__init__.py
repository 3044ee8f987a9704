"""Statistical tests and correlations."""
