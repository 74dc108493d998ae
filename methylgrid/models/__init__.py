"""Statistical models that are fitted to a matrix by distributed aggregation."""
