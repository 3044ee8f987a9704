"""Individual derived trip fields."""
