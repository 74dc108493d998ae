"""Ranks, running aggregates and totals of groups too large for one task.

A standard window sends a whole group, such as a chromosome, to one task. This module splits the
rows into consecutive slices instead. One window runs within each slice, and a second window over
one summary row per slice supplies the aggregate of all preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from methylgrid.functions.arrays import literal_array
from methylgrid.operators.tiles import count_tasks
from methylgrid.runtime import materialize

_SLICE_COLUMN = "_slice"
_ROWS_PER_SLICE = 1 << 16
_NUM_SALTS = 256
_SAMPLED_ROWS_PER_TASK = 100
# monotonically_increasing_id stores the row offset within a partition in its low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with zero-based row numbers in ``order_by`` order, and its row count."""
    # Checkpoint to freeze the sampled range boundaries, so a task retry cannot renumber rows.
    sliced_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id().bitwiseAND(
                    _ROW_OFFSET_MASK
                ),
            }
        )
    )
    slice_sizes = dict(sliced_df.groupBy(_SLICE_COLUMN).count().collect())
    slice_ids = range(max(slice_sizes, default=-1) + 1)
    offsets = list(
        accumulate((slice_sizes.get(slice_id, 0) for slice_id in slice_ids), initial=0)
    )
    row_number = literal_array(offsets, "bigint")[F.col(_SLICE_COLUMN)] + F.col(
        output_col
    )
    return sliced_df.withColumn(output_col, row_number).drop(_SLICE_COLUMN), offsets[-1]


def with_group_stats(
    df: DataFrame, keys: Sequence[str], row_id: Column, min_id_col: str, count_col: str
) -> DataFrame:
    """Add each group's minimum ``row_id`` as ``min_id_col`` and its row count as ``count_col``.

    ``row_id`` identifies a row within its group. It is also used to salt the group key, so a large
    group is spread over many tasks even when the statistics are joined back, while a small group
    is not replicated.
    """
    salted_keys = [*keys, _SLICE_COLUMN]
    salted_df = df.withColumn(
        _SLICE_COLUMN, F.pmod(F.xxhash64(row_id), F.lit(_NUM_SALTS))
    )
    window = Window.partitionBy(*keys)
    stats_df = (
        salted_df.groupBy(*salted_keys)
        .agg(F.min(row_id).alias(min_id_col), F.count("*").alias(count_col))
        .withColumns(
            {
                min_id_col: F.min(min_id_col).over(window),
                count_col: F.sum(count_col).over(window),
            }
        )
    )
    return salted_df.join(stats_df, salted_keys).select(
        *df.columns, min_id_col, count_col
    )


def is_skewed_group(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null flag for groups larger than about a quarter of the average rows per task.

    Group sizes are estimated by sampling, like slice boundaries, so use this only to choose between
    exact methods. All rows of a group get the same result, and at most about four groups per task
    are flagged, regardless of the row count.
    """
    sample_size = _SAMPLED_ROWS_PER_TASK * count_tasks(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    sampled_df = df.sample(sample_size / max(df.count(), sample_size), seed=0)
    skewed_df = (
        sampled_df.groupBy(key_hash)
        .count()
        .where(F.col("count") > _SAMPLED_ROWS_PER_TASK / 4)
    )
    return key_hash.isin([row[0] for row in skewed_df.collect()])


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by non-null ``keys``, sorted by ``order`` and run in bounded slices."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def over(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SlicedWindow:
        """Slice by range partitioning, whose sampled boundaries balance any key distribution."""
        partitioned_df = df.repartitionByRange(*keys, *order_by)
        sliced_df = materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        return cls(sliced_df, tuple(keys), tuple(order_by))

    @classmethod
    def over_positions(
        cls, df: DataFrame, keys: Sequence[str], position_col: str
    ) -> SlicedWindow:
        """Slice by an integer column that is unique within each group, which avoids sampling."""
        slice_id = F.expr(f"{position_col} div {_ROWS_PER_SLICE}")
        return cls(df.withColumn(_SLICE_COLUMN, slice_id), tuple(keys), (position_col,))

    @property
    def rows(self) -> DataFrame:
        """The rows with every column added so far."""
        return self.sliced.drop(_SLICE_COLUMN)

    def derive(self, **columns: Column) -> SlicedWindow:
        """Add columns and materialize, so that later aggregates do not recompute earlier ones."""
        return replace(self, sliced=materialize(self.sliced.withColumns(columns)))

    def max_before(self, **columns: Column) -> SlicedWindow:
        """Add each column's maximum over the group's preceding rows; null for the first row."""
        return self._before(columns, F.max, F.greatest)

    def sum_before(self, **columns: Column) -> SlicedWindow:
        """Add each column's sum over the group's preceding rows; 0 for the first row."""
        zero = F.lit(0)
        return self._before(
            columns, F.sum, lambda a, b: F.coalesce(a, zero) + F.coalesce(b, zero)
        )

    def rank(self, output_col: str) -> SlicedWindow:
        """Add each row's zero-based row number within its group."""
        return self.sum_before(**{output_col: F.lit(1)})

    def _before(
        self,
        columns: Mapping[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> SlicedWindow:
        slice_keys = [*self.keys, _SLICE_COLUMN]
        frame = (Window.unboundedPreceding, -1)
        preceding_rows = (
            Window.partitionBy(*slice_keys).orderBy(*self.order).rowsBetween(*frame)
        )
        preceding_slices = (
            Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN).rowsBetween(*frame)
        )

        summary_df = self.sliced.groupBy(*slice_keys).agg(
            *(aggregate(column).alias(name) for name, column in columns.items())
        )
        prefix_aggs = F.struct(
            *(aggregate(name).over(preceding_slices).alias(name) for name in columns)
        )
        result_df = (
            self.sliced.join(
                summary_df.select(*slice_keys, prefix_aggs.alias("_carried")),
                slice_keys,
            )
            .withColumns(
                {
                    name: combine(
                        F.col("_carried")[name], aggregate(column).over(preceding_rows)
                    )
                    for name, column in columns.items()
                }
            )
            .drop("_carried")
        )
        return replace(self, sliced=result_df)
