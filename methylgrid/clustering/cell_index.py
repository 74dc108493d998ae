"""Route queries through a broadcast cell tree, avoiding a shuffle at each level.

There are far fewer centres than rows, so they usually fit in each task's memory. Adjacent leaves
are grouped into shards, and a query is sent to a shard once however many of its leaves it probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from methylgrid.clustering.cell_tree import FAN_OUT, CellTree
from methylgrid.operators.tiles import count_chunks, cap_chunk_size
from methylgrid.operators.vectors import (
    find_k_nearest,
    group_indices_by_value,
    iter_row_blocks,
    to_matrix,
)
from methylgrid.runtime import broadcast_budget, create_local_table

# Each task holds one shard plus up to this many queries per shard row.
MAX_PROBES_PER_ROW = 3
_SHARD_ROWS = 1 << 16
_BYTES_PER_CELL = 256
_ROUTE_SCHEMA = "cell int, leaves array<int>, needed array<int>"

# One tree level: maps each split cell's ID to its child IDs and their centres.
_Level = dict[int, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CellIndex:
    """Sharded cell tree whose ``rows`` have a leaf ID in ``leaf`` and a shard ID in ``cell``."""

    rows: DataFrame
    shard_rows: int
    shared: Broadcast

    @classmethod
    def of(cls, tree: CellTree) -> CellIndex | None:
        """Build an index for the tree, or return None if its centres are too large to broadcast."""
        spark = tree.rows.sparkSession
        n_cells = 1 + sum(centres.count() for centres in tree.splits)
        if n_cells * (8 * tree.width + _BYTES_PER_CELL) > broadcast_budget(spark):
            return None
        path_col = F.array_append("cell", F.col("child")).alias("path")
        splits = [
            centres.select(path_col, "centre").toArrow() for centres in tree.splits
        ]
        paths = [list(map(tuple, split["path"].to_pylist())) for split in splits]
        cell_ids = {
            path: cell_id for cell_id, path in enumerate(sorted(sum(paths, [()])))
        }
        levels: list[_Level] = [{} for _ in splits]
        for level, split, children in zip(levels, splits, paths, strict=True):
            centres = dict(zip(children, to_matrix(split["centre"]), strict=True))
            for parent, (*siblings,) in groupby(
                sorted(children), lambda path: path[:-1]
            ):
                level[cell_ids[parent]] = tuple(
                    np.array([lookup[path] for path in siblings])
                    for lookup in (cell_ids, centres)
                )

        sizes = np.zeros(n_cells, np.int64)
        for path, size in tree.rows.groupBy("cell").count().collect():
            sizes[cell_ids[tuple(path)]] = size
        balanced_size = count_chunks(
            sizes.sum(), 2 * spark.sparkContext.defaultParallelism
        )
        shard_rows = cap_chunk_size(
            min(balanced_size, _SHARD_ROWS), tree.width, 1 + MAX_PROBES_PER_ROW
        )
        shards = ((np.cumsum(sizes) - sizes) // shard_rows).astype(np.int32)
        records = (
            (list(path), cell_id, shards[cell_id]) for path, cell_id in cell_ids.items()
        )
        shard_lookup = create_local_table(
            spark, records, "cell array<int>, leaf int, shard int"
        )
        rows = tree.rows.join(F.broadcast(shard_lookup), "cell").drop("cell")
        broadcast_index = spark.sparkContext.broadcast((levels, shards))
        return cls(rows.withColumnRenamed("shard", "cell"), shard_rows, broadcast_index)

    def probe(self, queries: DataFrame, beam_width: int) -> DataFrame:
        """Like :meth:`CellTree.probe`, but return one row of ``leaves`` per query and shard."""
        broadcast_index = self.shared

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            levels, shards = broadcast_index.value
            for batch in batches:
                profiles = to_matrix(batch["profile"])
                for rows in iter_row_blocks(
                    len(batch), min(beam_width * FAN_OUT, len(shards)) // 4
                ):
                    query_idx, leaves, min_beam = _beam_search(
                        levels, profiles[rows], beam_width
                    )
                    query_shard_keys = query_idx * len(shards) + shards[leaves]
                    offsets = np.flatnonzero(
                        np.diff(query_shard_keys, prepend=-1, append=-1)
                    )
                    routed = batch[rows].take(query_idx[offsets[:-1]])
                    routed = routed.append_column(
                        "cell", pa.array(shards[leaves[offsets[:-1]]])
                    )
                    for name, values in (("leaves", leaves), ("needed", min_beam)):
                        list_array = pa.ListArray.from_arrays(
                            offsets, values.astype(np.int32)
                        )
                        routed = routed.append_column(name, list_array)
                    yield routed

        return queries.mapInArrow(
            route_batches,
            StructType([*queries.schema, *StructType.fromDDL(_ROUTE_SCHEMA)]),
        )


def _beam_search(
    levels: list[_Level], profiles: np.ndarray, beam_width: int
) -> list[np.ndarray]:
    """Return query indices, leaves reached and minimum beam widths, sorted by query and leaf."""
    query_idx, distances = np.arange(len(profiles)), np.zeros(len(profiles))
    cells, min_beam = np.zeros_like(query_idx), np.ones_like(query_idx)
    for level in levels:
        candidates = []
        for cell, idx in group_indices_by_value(cells).items():
            if cell not in level:
                candidates.append(
                    (query_idx[idx], min_beam[idx], cells[idx], distances[idx])
                )
                continue
            children, centres = level[cell]
            nearest, child_distances = find_k_nearest(
                profiles[query_idx[idx]], centres, beam_width
            )
            idx = idx.repeat(nearest.shape[1])
            candidates.append(
                (
                    query_idx[idx],
                    min_beam[idx],
                    children[nearest.ravel()],
                    child_distances.ravel(),
                )
            )
        query_idx, min_beam, cells, distances = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        order = np.lexsort([cells, distances, query_idx])
        counts = np.bincount(query_idx)
        ranks = (
            1 + np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        )
        top_k = order[ranks <= beam_width]
        ranks = ranks[ranks <= beam_width]
        query_idx, cells, distances = query_idx[top_k], cells[top_k], distances[top_k]
        min_beam = np.maximum(min_beam[top_k], ranks)
    order = np.lexsort([cells, query_idx])
    return [column[order] for column in (query_idx, cells, min_beam)]
