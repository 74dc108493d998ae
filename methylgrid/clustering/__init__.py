"""Cluster, order and search regions by their methylation profiles."""
