"""Partition pairwise computations into tiles of bounded size.

Items are split into chunks, and a tile is a pair of chunks. Each task compares a tile's items with
matrix operations, so only items are shuffled and pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from methylgrid.runtime import materialize

TILE_KEYS = ("chunk_a", "chunk_b")

# Limits the profiles a task holds in memory at once to 256 MiB.
_VALUES_PER_TASK = 1 << 25


class Partitioning(NamedTuple):
    """The hash partitioning produced by ``repartition(n_partitions, *keys)``."""

    n_partitions: int
    keys: Sequence[str]


def cap_chunk_size(chunk_size: int, width: int, n_chunks: int = 2) -> int:
    """Cap ``chunk_size`` so ``n_chunks`` chunks of ``width``-value profiles fit in task memory."""
    return max(1, min(chunk_size, _VALUES_PER_TASK // (n_chunks * max(width, 1))))


def count_chunks(n_items: float, chunk_size: float) -> int:
    """Return the number of chunks needed for ``n_items``, with a minimum of one."""
    return max(1, math.ceil(n_items / chunk_size))


def hash_to_chunk(keys: Sequence[str], n_chunks: Column | int) -> Column:
    """Hash ``keys`` to a deterministic, uniformly distributed chunk ID."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_chunks)).cast("int")


def all_chunk_ids(n_chunks: Column | int) -> Column:
    """Return an array column of all chunk IDs."""
    return F.sequence(F.lit(0), F.lit(n_chunks).cast("int") - 1)


def replicate_to_tiles(df: DataFrame, partner_chunks: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its ``chunk`` with each of ``partner_chunks``.

    Tile keys are ordered so that ``chunk_a <= chunk_b``.
    """
    return (
        df.withColumn("_partner", F.explode(partner_chunks))
        .withColumns(
            {
                "chunk_a": F.least("chunk", "_partner"),
                "chunk_b": F.greatest("chunk", "_partner"),
            }
        )
        .drop("_partner")
    )


def count_tasks(spark: SparkSession) -> int:
    """Return the number of tasks to distribute a job's tiles across."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, n_partitions)


def repartition_tiles(
    tiles: DataFrame,
    n_chunks: int,
    n_slices: int = 1,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Distribute tiles across tasks, splitting them by ``slice`` if tasks outnumber tiles.

    Tiles are small but compute-heavy, so Spark's size-based partitioning would put many in one
    task, and hash partitioning a small number of tiles would leave cores idle.

    If ``partitioning`` is given, it is used instead and every tile is split across its partitions.
    Spark skips that shuffle if the rows are already partitioned that way.
    """
    if partitioning:
        return tiles.repartition(partitioning.n_partitions, *partitioning.keys)
    n_tiles = n_chunks * (n_chunks + 1) // 2
    n_tasks = count_tasks(tiles.sparkSession)
    tasks_per_tile = min(n_slices, max(1, n_tasks // n_tiles))
    tile_offset = F.expr("chunk_b * (chunk_b + 1L) div 2 + chunk_a") * tasks_per_tile
    group_id = (
        tile_offset + F.col("slice") % tasks_per_tile
        if tasks_per_tile > 1
        else tile_offset
    ).cast("int")
    n_tasks = min(n_tiles * tasks_per_tile, n_tasks)
    return tiles.withColumn("_group", group_id).repartitionById(n_tasks, "_group")


def group_tiles(tiles: DataFrame, n_chunks: int) -> GroupedData:
    """Group rows by tile after partitioning them with :func:`repartition_tiles`."""
    return repartition_tiles(tiles, n_chunks).groupBy("_group")


def materialize_chunks(partitioned: DataFrame) -> DataFrame:
    """Collect each ``chunk`` into a ``rows`` array and materialize the result.

    The input is expected to have one partition per chunk.
    """
    return materialize(
        partitioned.groupBy("chunk").agg(F.collect_list(F.struct("*")).alias("rows"))
    )


def map_tiles(
    chunks: DataFrame,
    tile_fn: Callable[[pa.Table], pa.Table | Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn`` to the rows of every pair of materialized chunks and of each chunk alone.

    A Cartesian product reads both chunks without a shuffle. Unlike :func:`replicate_to_tiles`, it
    uses no extra disk space, regardless of how many tiles a row belongs to.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *chunk_ids, rows_a, rows_b in zip(*batch.columns, strict=True):
                tile_rows = pa.chunked_array(
                    [side.values for side in (rows_a, rows_b) if side.is_valid]
                )
                tile = pa.Table.from_struct_array(tile_rows)
                for name, chunk_id in zip(TILE_KEYS, chunk_ids, strict=True):
                    tile = tile.append_column(name, pa.repeat(chunk_id, len(tile)))
                result = tile_fn(tile)
                yield from (
                    result.to_batches() if isinstance(result, pa.Table) else result
                )

    left, right = (chunks.toDF(f"chunk_{side}", f"rows_{side}") for side in "ab")
    tiles = left.hint("shuffle_replicate_nl").join(right, F.expr("chunk_a <= chunk_b"))
    rows_b_or_null = F.expr("IF(chunk_a < chunk_b, rows_b, NULL) AS rows_b")
    return tiles.select(*TILE_KEYS, "rows_a", rows_b_or_null).mapInArrow(
        process_batches, schema
    )
