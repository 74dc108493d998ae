"""Pipeline entry points that read input files and write each stage's output."""
