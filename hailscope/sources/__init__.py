"""Input file readers and output table storage."""
