"""Group nearby regions whose methylation is correlated across samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.clustering.components import connected_components
from methylgrid.functions.intervals import REGION_COLUMNS, REGION_SCHEMA, region_id
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.operators.moments import ZERO_VARIANCE_TOLERANCE, centred_sums
from methylgrid.operators.ordering import with_group_stats
from methylgrid.operators.tiles import (
    TILE_KEYS,
    all_chunk_ids,
    replicate_to_tiles,
    hash_to_chunk,
    cap_chunk_size,
)
from methylgrid.operators.vectors import to_matrix
from methylgrid.runtime import materialize

# Genomic bin width as a multiple of max_distance; wide bins keep boundary replication low.
_PARTITION_SPAN_FACTOR = 64
_ROW_BATCH_SIZE = 64


def group_comethylated(
    matrix: RegionMatrix,
    max_distance: int = 5000,
    min_samples: int = 10,
    min_correlation: float = 0.9,
    chunk_size: int = 1024,
) -> DataFrame:
    """Return each region's ``group_id`` (the ID of its group's first region) and ``group_size``.

    Regions are linked if their starts are at most ``max_distance`` apart and their correlation
    over at least ``min_samples`` shared samples exceeds ``min_correlation``. Groups are the
    connected components of this graph. Each task emits only a local component per region, so edges
    are never shuffled. Local components that share a region are then merged. Dense genomic bins
    are split into tiles.
    """

    def is_correlated(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        sums = centred_sums(x, y)
        valid = sums["n"] >= min_samples
        for side in "ab":
            noise_floor = (
                sums["n"] * (ZERO_VARIANCE_TOLERANCE * sums[f"mean_{side}"]) ** 2
            )
            valid &= sums[f"spread_{side}"] > noise_floor
        scale = np.sqrt(sums["spread_a"] * sums["spread_b"])
        return valid & (sums["product"] > min_correlation * scale)

    def find_local_components(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(name, "ascending") for name in REGION_COLUMNS])
        starts = tile["region_start"].to_numpy()
        rates = to_matrix(tile["rates"])
        roots = np.arange(len(tile))
        for offset in range(0, len(tile), _ROW_BATCH_SIZE):
            rows = slice(offset, offset + _ROW_BATCH_SIZE)
            nearby = slice(
                offset, starts.searchsorted(starts[rows][-1] + max_distance, "right")
            )
            in_range = np.abs(starts[nearby] - starts[rows, None]) <= max_distance
            roots = _union_groups(
                roots,
                offset
                + np.argwhere(in_range & is_correlated(rates[rows], rates[nearby])),
            )
        regions = tile.select(list(REGION_COLUMNS))
        return regions.append_column("local", regions.take(roots).to_struct_array())

    chunk_size = cap_chunk_size(chunk_size, len(matrix.samples))
    local_components = materialize(
        _assign_tiles(
            matrix.rows.select(*REGION_COLUMNS, "rates"), max_distance, chunk_size
        )
        .groupBy("chrom", "stretch", *TILE_KEYS)
        .applyInArrow(
            find_local_components, f"{REGION_SCHEMA}, local struct<{REGION_SCHEMA}>"
        )
    )
    region_nodes = local_components.groupBy(*REGION_COLUMNS).agg(
        F.min("local").alias("node")
    )
    cross_tile_edges = local_components.join(region_nodes, list(REGION_COLUMNS)).where(
        "local != node"
    )
    components = connected_components(
        cross_tile_edges.selectExpr("local AS a", "node AS b").distinct()
    )
    joined = region_nodes.join(components, "node", "left")
    grouped = materialize(
        joined.select(*REGION_COLUMNS, F.coalesce("component", "node").alias("group"))
    )
    with_stats = with_group_stats(
        grouped, ["group"], F.struct(*REGION_COLUMNS), "first", "group_size"
    )
    group_id = region_id([f"first.{name}" for name in REGION_COLUMNS])
    return with_stats.select(*REGION_COLUMNS, group_id.alias("group_id"), "group_size")


def _assign_tiles(df: DataFrame, max_distance: int, chunk_size: int) -> DataFrame:
    """Assign rows to genomic bins and tiles, copying rows near a boundary to the previous bin."""
    bin_width = _PARTITION_SPAN_FACTOR * max(max_distance, 1)
    bin_ids = F.expr(
        f"sequence((region_start - {max_distance:d}) div {bin_width}, region_start div {bin_width})"
    )
    binned = materialize(df.withColumn("stretch", F.explode(bin_ids)))
    with_counts = with_group_stats(
        binned, ["chrom", "stretch"], F.struct(*REGION_COLUMNS), "first", "n_regions"
    )
    n_chunks = F.ceil(F.col("n_regions") / chunk_size)
    tiles = replicate_to_tiles(
        with_counts.withColumn("chunk", hash_to_chunk(REGION_COLUMNS, n_chunks)),
        all_chunk_ids(n_chunks),
    )
    return tiles.drop("first", "n_regions")


def _union_groups(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge linked groups with union-find; ``roots`` maps each row to its group's first row."""
    while True:
        edge_roots = roots[edges]
        edges = edge_roots[edge_roots[:, 0] != edge_roots[:, 1]]
        if not len(edges):
            return roots
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
