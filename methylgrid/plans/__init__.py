"""Predefined queries over a study's tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame; :mod:`methylgrid.sources.tables` describes
the tables. Queries that also write output accept ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
