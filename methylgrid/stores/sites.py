"""Storage for ingested sites and their skipped or rejected lines, partitioned by sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.operators.rates import rate_expr_for_mode, to_partial_aggregates
from methylgrid.options import validate_mode
from methylgrid.sources.records import (
    ACCEPTED,
    HEADER,
    SITE_LAYOUTS,
    accepted,
    filter_rejected_lines,
)
from methylgrid.stores.tables import SampleTable

LINE_COUNT_COLUMNS = ("n_lines", "n_skipped", "n_rejected", "n_loaded")

_SITE_SCHEMA = "sample_id string, chrom string, site_start bigint, site_end bigint"


class SiteStore:
    """Stores sites with the value columns that ``mode`` requires.

    Skipped and rejected lines are kept as raw text in the same table, so a delivery is scanned and
    written only once and its line counts are always consistent with the stored data.
    """

    def __init__(self, spark: SparkSession, folder: str, mode: str = "rate") -> None:
        value_schema = ", ".join(
            f"{name} double" for name in SITE_LAYOUTS[validate_mode(mode)].numbers
        )
        schema = f"{_SITE_SCHEMA}, {value_schema}, status string, line_text string"
        self._table = SampleTable(spark, f"{folder}/{mode}", schema)
        self._mode = mode

    def load(self, parsed_lines: DataFrame, samples: Sequence[str]) -> None:
        """Add or overwrite ``samples``; ``parsed_lines`` must contain all of their lines."""
        unparsed_text = F.when(F.col("status") != ACCEPTED, F.col("line_text"))
        self._table.put(parsed_lines.withColumn("line_text", unparsed_text), samples)

    def sites(self, samples: Sequence[str] | None = None) -> DataFrame:
        """Return the accepted sites for ``samples`` (default: all samples)."""
        return accepted(self._table.read(samples))

    def rejected_lines(self, samples: Sequence[str] | None = None) -> DataFrame:
        """Return ``sample_id``, ``line_text`` and ``reason`` for each rejected line."""
        return filter_rejected_lines(self._table.read(samples)).select(
            "sample_id", "line_text", "reason"
        )

    def account(self, samples: Sequence[str] | None = None) -> DataFrame:
        """Return :data:`LINE_COUNT_COLUMNS` and the mode's ``mean_rate`` per non-empty sample."""
        status = F.col("status")
        conditions = (
            F.lit(True),
            status == HEADER,
            ~status.isin(HEADER, ACCEPTED),
            status == ACCEPTED,
        )
        counts = map(F.count_if, conditions)
        return (
            to_partial_aggregates(self._table.read(samples))
            .groupBy("sample_id")
            .agg(*counts, rate_expr_for_mode(self._mode))
            .toDF("sample_id", *LINE_COUNT_COLUMNS, "mean_rate")
        )
