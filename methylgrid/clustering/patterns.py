"""Cluster regions into a fixed number of methylation patterns with k-means."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.clustering.cells import home_cell
from methylgrid.functions.arrays import literal_array, sum_of_squares
from methylgrid.functions.intervals import REGION_COLUMNS, REGION_SCHEMA
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.operators.tiles import count_chunks, hash_to_chunk, cap_chunk_size
from methylgrid.operators.vectors import find_k_nearest, to_arrays, to_matrix
from methylgrid.runtime import create_local_table, materialize

logger = logging.getLogger(__name__)

# Each task reduces a chunk of profiles to _SUMMARY_POINTS_PER_GROUP weighted points per group.
_PROFILES_PER_CHUNK = 4096
_SUMMARY_POINTS_PER_GROUP = 8
_RESTARTS = 8
_INIT_ITERATIONS = 15
_MAX_ITERATIONS = 100
_SUMMARY_SCHEMA = "key bigint, weight double, profile array<double>"
_MEANS_SCHEMA = "group_id int, sample_id string, mean_rate double"


@dataclass(frozen=True)
class PatternGroups:
    """Result of clustering regions by methylation pattern.

    Attributes:
        regions: Each region's ``group_id`` and ``distance`` to its group's mean profile.
        means: Mean profiles as ``group_id``, ``sample_id`` and ``mean_rate``, with missing rates
            treated as 0.
    """

    regions: DataFrame
    means: DataFrame


def cluster_patterns(
    matrix: RegionMatrix, n_groups: int = 12, tolerance: float = 0.015
) -> PatternGroups:
    """Cluster regions into ``n_groups`` non-empty groups, or one per distinct profile if fewer.

    Initial centres are fitted on a weighted summary of all regions, then refined on the full data
    until the fraction of regions closer to another group's mean is at most ``tolerance``. Spark's
    ``KMeans`` guarantees neither this convergence criterion nor the requested number of groups.
    """
    spark = matrix.rows.sparkSession
    points = materialize(matrix.profiles().select(*REGION_COLUMNS, "profile"))
    summary = _build_weighted_summary(
        points, _SUMMARY_POINTS_PER_GROUP * n_groups, len(matrix.samples)
    )
    if not (len(summary) and matrix.samples):
        regions = create_local_table(
            spark, [], f"{REGION_SCHEMA}, group_id int, distance double"
        )
        return PatternGroups(regions, create_local_table(spark, [], _MEANS_SCHEMA))

    initial_centres = to_matrix(
        _fit_weighted_kmeans(summary, n_groups, _RESTARTS)["profile"]
    )
    centres = _add_missing_centres(points, initial_centres, n_groups)
    means, _ = _compute_group_means(points, centres, centres)
    for _ in range(_MAX_ITERATIONS):
        next_centres = _add_missing_centres(points, means, n_groups)
        next_means, reassigned_fraction = _compute_group_means(
            points, next_centres, centres
        )
        if (
            len(centres) == len(means) == len(next_centres)
            and reassigned_fraction <= tolerance
        ):
            break
        centres, means = next_centres, next_means
    else:
        raise RuntimeError(
            f"The pattern groups did not settle in {_MAX_ITERATIONS} passes."
        )

    regions = points.withColumn("group_id", home_cell(centres)).select(
        *REGION_COLUMNS, "group_id", _distance_to(means).alias("distance")
    )
    mean_records = (
        (group_id, sample_id, rate)
        for group_id, mean in enumerate(means.tolist())
        for sample_id, rate in zip(matrix.samples, mean, strict=True)
    )
    return PatternGroups(
        regions, create_local_table(spark, mean_records, _MEANS_SCHEMA)
    )


def _distance_to(centres: np.ndarray) -> Column:
    centre = literal_array(centres.tolist(), "array<double>")[F.col("group_id")]
    return F.sqrt(sum_of_squares(F.zip_with("profile", centre, lambda a, b: a - b)))


def _compute_group_means(
    points: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the means of the non-empty groups and the fraction of regions that were reassigned."""
    exploded = points.select(
        home_cell(centres).alias("group_id"),
        home_cell(previous_centres).alias("before"),
        "profile",
    ).select("group_id", "before", F.posexplode("profile").alias("position", "rate"))
    # Collects only one row per group and sample.
    stats = (
        exploded.groupBy("group_id", "position")
        .agg(
            F.avg("rate"),
            F.count("*"),
            F.count_if(F.col("group_id") != F.col("before")),
        )
        .collect()
    )
    _, _, means, n_regions, n_reassigned = np.array(sorted(stats)).T
    logger.info(
        "%.2f%% of regions changed group", 100 * n_reassigned.sum() / n_regions.sum()
    )
    return means.reshape(-1, centres.shape[1]), n_reassigned.sum() / n_regions.sum()


def _add_missing_centres(
    points: DataFrame, centres: np.ndarray, n_groups: int
) -> np.ndarray:
    """Add the farthest point as a centre until there are ``n_groups`` or every profile is one."""
    while len(centres) < n_groups:
        assigned = points.withColumn("group_id", home_cell(centres))
        farthest = assigned.agg(
            F.max(F.struct(_distance_to(centres), "profile"))
        ).first()[0]
        if farthest[0] < 1e-12:
            break
        centres = np.vstack([centres, farthest.profile])
    return centres


def _build_weighted_summary(
    points: DataFrame, points_per_chunk: int, n_samples: int
) -> pa.Table:
    """Reduce the points to at most one chunk, with ``weight`` counting the regions represented."""
    chunk_size = max(
        cap_chunk_size(_PROFILES_PER_CHUNK, n_samples, 4), 4 * points_per_chunk
    )
    summary = points.select(
        F.xxhash64(*REGION_COLUMNS).alias("key"), F.lit(1.0).alias("weight"), "profile"
    )
    while (n_chunks := count_chunks(summary.count(), chunk_size)) > 1:
        chunks = summary.groupBy(hash_to_chunk(["key"], n_chunks))
        summary = materialize(
            chunks.applyInArrow(
                lambda chunk: _fit_weighted_kmeans(chunk, points_per_chunk),
                _SUMMARY_SCHEMA,
            )
        )
    return summary.toArrow()


def _fit_weighted_kmeans(
    points: pa.Table, n_centres: int, restarts: int = 1
) -> pa.Table:
    """Fit weighted centres to weighted points with k-means++ (Arthur and Vassilvitskii 2007)."""
    points = points.sort_by("key")
    profiles = to_matrix(points["profile"])
    weights = points["weight"].to_numpy()

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        return weights * np.square(find_k_nearest(profiles, centres, 1)[1].ravel())

    def fit_once(seed: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(seed)
        centre_idx = [rng.choice(len(points), p=weights / weights.sum())]
        costs = compute_costs(profiles[centre_idx])
        while len(centre_idx) < n_centres and costs.any():
            centre_idx.append(rng.choice(len(points), p=costs / costs.sum()))
            costs = np.minimum(costs, compute_costs(profiles[centre_idx[-1:]]))
        centres = profiles[centre_idx]
        for _ in range(_INIT_ITERATIONS):
            labels = find_k_nearest(profiles, centres, 1)[0].ravel()
            member_weights = (np.unique(labels)[:, None] == labels) * weights
            centres = (
                member_weights @ profiles / member_weights.sum(axis=1, keepdims=True)
            )
        return centres, member_weights.sum(axis=1)

    centres, centre_weights = min(
        map(fit_once, range(restarts)),
        key=lambda result: compute_costs(result[0]).sum(),
    )
    keys = points["key"][: len(centres)]
    return pa.table(
        {"key": keys, "weight": centre_weights, "profile": to_arrays(centres)}
    )
