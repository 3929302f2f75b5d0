"""Model training, scoring and comparison."""
