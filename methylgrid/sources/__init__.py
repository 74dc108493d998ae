"""Readers and writers for sample sheets, BED, bedGraph and matrix files, and Parquet tables."""
