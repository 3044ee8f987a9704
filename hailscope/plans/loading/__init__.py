"""Reading, enriching, filtering and writing trip data."""
