"""Test that distributed linkage builds the same tree as sequential agglomerative clustering."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
import pytest
from methylgrid.operators.vectors import iter_candidate_pairs, to_arrays
from tests.helpers import (
    naive_pairwise_distances,
    assert_same_rows,
    cut_dendrogram,
    naive_linkage,
)


def assert_matches_naive_tree(tree, points):
    merges = naive_linkage(naive_pairwise_distances(points))
    assert_same_rows(tree.merges(), merges)
    (leaf_order,) = cut_dendrogram(merges)
    assert_same_rows(tree.leaves.select("col_pos", "leaf_id"), enumerate(leaf_order))


def make_point_datasets():
    rng = np.random.default_rng(5)
    clustered = rng.random((6, 8))[rng.integers(6, size=150)] + rng.normal(
        0, 0.02, (150, 8)
    )
    with_duplicates = rng.random((90, 3))
    with_duplicates[::3] = with_duplicates[40]
    return {
        "separate groups": (clustered, 40),
        "one shapeless cloud": (
            rng.normal(size=(90, 20)) * rng.uniform(0.5, 2, (90, 1)),
            32,
        ),
        "ties everywhere": (rng.integers(4, size=(90, 3)) / 4, 24),
        "all equally far": (np.eye(14), 5),
        "a third are copies": (with_duplicates, 24),
        "one large cluster": (
            np.vstack([clustered[:, :2] / 50, rng.random((50, 2)) + 1]),
            24,
        ),
        "many samples": (
            clustered[:60].repeat(40, axis=1) + rng.normal(0, 0.02, (60, 320)),
            32,
        ),
    }


def make_single_tile(points, cluster_ids, radius):
    """Return a tile containing all points with the same search radius, and their cluster table."""
    tile_keys = dict.fromkeys(
        ["block", "chunk", "chunk_a", "chunk_b"], np.zeros(len(cluster_ids), np.int32)
    )
    members = {
        "cluster": cluster_ids,
        "weight": np.ones_like(cluster_ids),
        "profile": to_arrays(points),
    }
    tile = pa.table(
        {**members, **tile_keys, "reach": np.full(len(cluster_ids), float(radius))}
    )
    unique_ids, sizes = np.unique(cluster_ids, return_counts=True)
    cluster_stats = {
        "cluster": unique_ids,
        "size": sizes,
        "n_points": sizes,
        "height": 0.0 * sizes,
    }
    return tile, pa.table({**cluster_stats, "profile": to_arrays(points[unique_ids])})


def make_tight_clusters(n_clusters, cluster_size):
    rng = np.random.default_rng(13)
    points = rng.random((n_clusters, 8)).repeat(cluster_size, axis=0)
    return (
        points + rng.normal(0, 0.01, points.shape),
        np.arange(len(points)) // cluster_size * cluster_size,
    )


@pytest.mark.parametrize("scale", [1e-30, 1, 1e30])
def test_candidates_include_all_pairs_within_radius_with_few_false_positives(scale):
    points = (np.random.default_rng(12).random((1_500, 5)) + 1_000) * scale
    distances = naive_pairwise_distances(points)
    radii = np.sort(distances)[:, 5] * (1 + 1e-12)
    is_close = np.triu(distances < np.maximum.outer(radii, radii), 1)
    pair_counts = np.zeros(distances.shape, int)
    for left, right, _ in iter_candidate_pairs(points, radii, np.arange(len(points))):
        np.add.at(pair_counts, (np.minimum(left, right), np.maximum(left, right)), 1)
    assert (
        pair_counts[is_close] == 1
    ).all() and pair_counts.sum() < 1.1 * is_close.sum()
