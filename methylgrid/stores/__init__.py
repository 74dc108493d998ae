"""Stores that persist results between runs and update them incrementally."""
