"""Exact Jaccard self-join on word n-grams, computed as a blocked sparse matrix product."""
