"""Tests for nearest neighbours, approximate ordering and region clustering against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from methylgrid.clustering.comethylation import group_comethylated
from methylgrid.clustering.components import connected_components
from methylgrid.clustering.patterns import cluster_patterns
from methylgrid.runtime import create_local_table
from tests.helpers import (
    naive_pairwise_distances,
    assert_same_rows,
    leaf_positions,
    make_matrix,
)


@pytest.fixture(scope="module")
def crowded():
    """Return noisy clusters of profiles in which every third profile is identical."""
    rng = np.random.default_rng(11)
    centres = rng.random((5, 12))
    points = centres[rng.integers(5, size=600)] + rng.normal(0, 0.05, (600, 12))
    points[::3] = points[1]
    return points


def neighbour_recall(neighbours, points, region_ids) -> float:
    distances = naive_pairwise_distances(points)
    np.fill_diagonal(distances, np.inf)
    k = min(10, len(region_ids) - 1)
    neighbours = neighbours.toPandas().sort_values(["region_id", "neighbour_rank"])
    index_by_id = {region_id: i for i, region_id in enumerate(region_ids)}
    region_idx = neighbours.region_id.map(index_by_id)
    neighbour_idx = neighbours.neighbour_id.map(index_by_id)

    assert neighbours.neighbour_rank.tolist() == list(range(1, k + 1)) * len(region_ids)
    assert not neighbours.duplicated(["region_id", "neighbour_id"]).any()
    assert (np.diff(neighbours.distance.to_numpy().reshape(-1, k)) >= 0).all()
    np.testing.assert_allclose(
        neighbours.distance, distances[region_idx, neighbour_idx], rtol=1e-9
    )
    return (
        distances[region_idx, neighbour_idx] <= np.sort(distances)[region_idx, k - 1]
    ).mean()


def path_length_ratio(col_pos, points) -> float:
    def path_length(positions):
        return np.linalg.norm(
            np.diff(points[np.argsort(positions)], axis=0), axis=1
        ).sum()

    assert sorted(col_pos) == list(range(len(points)))
    return path_length(col_pos) / path_length(leaf_positions(points))


def test_rare_profiles_get_own_clusters_among_many_duplicates(spark):
    points = np.full((20_000, 2), 0.1)
    points[:4, 0] = [0.2, 0.4, 0.6, 0.8]
    sizes = (
        cluster_patterns(make_matrix(spark, points))
        .regions.groupBy("group_id")
        .count()
        .collect()
    )
    assert sorted(row.group_id for row in sizes) == list(range(5))
    assert sorted(row["count"] for row in sizes) == [1, 1, 1, 1, 19_996]


def test_cluster_patterns_handles_empty_matrix(spark):
    assert cluster_patterns(make_matrix(spark, np.ones((0, 2)))).regions.isEmpty()


def test_connected_components_of_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 140)),
        (201, 200),
    ]
    result = connected_components(
        create_local_table(spark, edges, "a bigint, b bigint")
    )
    nodes = {node for edge in edges for node in edge}
    assert_same_rows(result, [(node, node // 100 * 100) for node in nodes])


def test_comethylated_group_spans_many_genomic_bins(spark):
    profiles = np.tile(np.linspace(0, 1, 12), (400, 1))
    profiles[250] = 0.3
    result = group_comethylated(make_matrix(spark, profiles), max_distance=10)
    expected = [("chr1-0-5", 250), ("chr1-2500-2505", 1), ("chr1-2510-2515", 149)]
    assert_same_rows(result.select("group_id", "group_size").distinct(), expected)
