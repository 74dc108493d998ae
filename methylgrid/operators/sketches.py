"""Single-pass approximate statistics over all site calls, using fixed-size mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.functions.arrays import literal_array
from methylgrid.functions.labels import tissue_label
from methylgrid.functions.rates import finite_or_null
from methylgrid.operators.overlap import filter_valid_sites
from methylgrid.operators.tiles import (
    TILE_KEYS,
    all_chunk_ids,
    replicate_to_tiles,
    hash_to_chunk,
)
from methylgrid.runtime import materialize

# Log2 of the sketch sizes. Each gives a standard error of at most 0.8%.
_DISTINCT_SKETCH_BITS = 14
_OVERLAP_SKETCH_BITS = 12
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_rate_quantiles(
    sites: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles and the exact count of each sample's finite rates."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        sites.where(finite_or_null().isNotNull())
        .groupBy("sample_id")
        .agg(
            F.count("*").alias("n_rates"),
            F.percentile_approx("meth_rate", fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "sample_id",
            "n_rates",
            F.posexplode("quantiles").alias("at", "rate_quantile"),
        )
        .withColumn("pct", literal_array(percentiles, "int")[F.col("at")])
        .select("sample_id", "pct", "n_rates", "rate_quantile")
    )


def estimate_distinct_positions(sites: DataFrame) -> DataFrame:
    """Count rows and estimate distinct positions per tissue and chromosome.

    A union of theta sketches keeps exactly the smallest hashes, so the estimate depends only on
    the set of positions and not on duplicates or partitioning.
    """
    per_sample = (
        filter_valid_sites(sites)
        .groupBy("sample_id", "chrom")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("site_start", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    estimate = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)
    )
    return per_sample.groupBy(tissue_label().alias("label"), "chrom").agg(
        F.sum("n_rows").alias("n_rows"), estimate.alias("approx_positions")
    )


def estimate_position_overlap(sites: DataFrame) -> DataFrame:
    """Estimate the ``jaccard`` similarity between the position sets of each sample pair.

    Sites are scanned once to build one sketch per sample. Sketches are paired within tiles after
    the shuffle, which avoids shuffling a copy for every pair.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("chrom", "site_start"), _OVERLAP_SKETCH_BITS)
    sketches = materialize(
        filter_valid_sites(sites).groupBy("sample_id").agg(sketch.alias("sketch"))
    )
    n_chunks = max(1, math.isqrt(sketches.count()))
    chunked = sketches.withColumn("chunk", hash_to_chunk(["sample_id"], n_chunks))
    tiles = replicate_to_tiles(chunked, all_chunk_ids(n_chunks))
    left, right = (
        tiles.where(f"chunk = chunk_{side}").selectExpr(
            *TILE_KEYS, f"sample_id AS {side}", f"sketch AS sketch_{side}"
        )
        for side in "ab"
    )
    # The union is sized to hold both sketches, so both estimates use the same sampled positions.
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _OVERLAP_SKETCH_BITS + 2)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        left.join(right.hint("merge"), list(TILE_KEYS))
        .where("chunk_a < chunk_b OR a < b")
        .select(
            F.least("a", "b").alias("sample_a"),
            F.greatest("a", "b").alias("sample_b"),
            (intersection_size / union_size).alias("jaccard"),
        )
    )
