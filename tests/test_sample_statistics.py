"""Tests for pairwise sample statistics and sketch estimates against exact computations."""

from __future__ import annotations

from itertools import combinations, product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_COLUMNS
from methylgrid.operators.moments import squared_differences
from methylgrid.operators.sample_pairs import (
    correlate_samples,
    find_nearest_samples,
    compute_pairwise_sums,
)
from methylgrid.operators.sketches import (
    estimate_distinct_positions,
    estimate_position_overlap,
)
from methylgrid.plans import quality
from methylgrid.runtime import create_local_table
from methylgrid.sources.tables import SCHEMAS
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    label,
    make_matrix,
    collect_tuples,
)


def valid_sites(study: str) -> pd.DataFrame:
    predicate = "chrom IS NOT NULL AND site_start BETWEEN 0 AND site_end"
    return (
        connect_duckdb(study)
        .execute(f"SELECT * FROM site_calls WHERE {predicate}")
        .df()
    )


def to_long_rates(matrix):
    return matrix.cells().select("sample_id", *REGION_COLUMNS, "meth_rate")


@pytest.fixture
def many_positions(spark):
    """Return five samples of 200,000 positions, each offset by 50,000 from the previous one."""
    start = F.expr("id div 5 + id % 5 * 50000")
    return spark.range(1_000_000).select(
        F.expr("concat('liver_', id % 5)").alias("sample_id"),
        F.lit("chr1").alias("chrom"),
        start.alias("site_start"),
        (start + 1).alias("site_end"),
    )


@pytest.mark.parametrize(
    ("n_features", "chunk_size"), [(80, 3), (90_000, 3), (90_000, 7)]
)
def test_correlations_across_tiles_with_missing_values_constants_and_offsets(
    spark, n_features, chunk_size
):
    rng = np.random.default_rng(8)
    values = rng.random((80, 7))
    values[:, 1], values[:, 4], values[:, 6] = (
        0.1,
        100 * values[:, 0],
        99 + values[:, 2] / 1000,
    )
    values[rng.random(values.shape) < 0.3] = np.nan
    matrix = make_matrix(spark, values)
    expected = []
    for a, b in combinations(range(7), 2):
        shared = values[~np.isnan(values[:, a] + values[:, b])]
        correlation = (
            None if 1 in (a, b) else np.corrcoef(shared[:, a], shared[:, b])[0, 1]
        )
        expected.append(
            (matrix.samples[a], matrix.samples[b], len(shared), correlation)
        )
    result = correlate_samples(
        to_long_rates(matrix), REGION_COLUMNS, matrix.samples, n_features, chunk_size
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("chunk_size", [2, 5])
def test_correlations_are_independent_of_input_partitioning(spark, chunk_size):
    values = np.random.default_rng(3).random((200, 5))
    matrix = make_matrix(spark, values)
    exact = np.corrcoef(values.T)
    rates = to_long_rates(matrix).repartition(3, "sample_id")
    sample_ids = matrix.samples
    result = correlate_samples(
        rates, REGION_COLUMNS, sample_ids, 90_000, chunk_size, n_partitions=3
    )
    expected = [
        (sample_ids[a], sample_ids[b], 200, exact[a, b])
        for a, b in combinations(range(5), 2)
    ]
    assert_same_rows(result, expected)


def test_correlations_average_duplicates_and_skip_invalid_rows(spark, tmp_path):
    def compute_correlations(name: str, rows: list[tuple]):
        sites = create_local_table(
            spark, [(*row, 1, 1) for row in rows], SCHEMAS["site_calls"]
        )
        sites.write.parquet(str(tmp_path / name / "site_calls.parquet"))
        return quality.sample_correlations(spark, str(tmp_path / name))

    duplicates = [
        ("a", "chr1", 1, 2, 0.0),
        ("a", "chr1", 1, 2, 0.0),
        ("a", "chr1", 1, 9, 0.9),
    ]
    fractions = [
        ("a", "chr1", 2, 3, 0.5),
        ("a", "", 3, 3, 0.4),
        ("c", "chr1", 1, 2, 0.1),
    ]
    percentages = [
        ("b", "chr1", 1, 2, 10.0),
        ("b", "chr1", 2, 3, 20.0),
        ("b", "", 3, 4, 90.0),
    ]
    invalid = [
        (None, "chr1", 1, 2, 0.5),
        ("a", None, 1, 2, 0.5),
        ("a", "chr1", None, 2, 0.5),
        ("a", "chr1", 2, 1, 0.7),
        ("a", "chr1", 2, 3, float("nan")),
        ("c", "chr1", 2, 3, None),
    ]
    correlation = np.corrcoef([0.3, 0.5, 0.4], [10, 20, 90])[0, 1]
    expected = [("a", "b", 3, correlation), ("a", "c", 1, None), ("b", "c", 1, None)]
    assert_same_rows(
        compute_correlations("all", duplicates + fractions + percentages + invalid),
        expected,
    )
    assert_same_rows(compute_correlations("odd", invalid), [])
    assert_same_rows(compute_correlations("empty", []), [])


def test_task_emits_one_row_per_pair_regardless_of_slice_count(spark):
    cells = make_matrix(spark, np.ones((300, 6))).cells()
    sums = compute_pairwise_sums(
        cells, REGION_COLUMNS, 6, 200_000, squared_differences, chunk_size=2
    )
    assert_same_rows(sums, [(*pair, 300.0, 0.0) for pair in combinations(range(6), 2)])


def test_identical_samples_have_zero_distance_and_ties_break_by_name(spark):
    base_rates = np.random.default_rng(9).random(50)
    values = np.column_stack([base_rates, base_rates, base_rates + 0.25])
    matrix = make_matrix(spark, values, ["liver_1", "lung_1", "lung_2"])
    assert_same_rows(
        find_nearest_samples(to_long_rates(matrix)).drop("label", "nearest_label"),
        [
            ("liver_1", "lung_1", 0.0, False),
            ("lung_1", "liver_1", 0.0, True),
            ("lung_2", "liver_1", 0.25, True),
        ],
    )


def test_approx_quantiles_are_observed_rates_within_rank_tolerance(spark, study):
    sites = pd.read_parquet(Path(study) / "site_calls.parquet")
    finite = sites[np.isfinite(sites.meth_rate)]
    rates = {
        sample: np.sort(rows.meth_rate) for sample, rows in finite.groupby("sample_id")
    }
    result = collect_tuples(quality.approx_rate_quantiles(spark, study))
    assert sorted(row[:2] for row in result) == list(
        product(sorted(rates), (5, 25, 50, 75, 95))
    )
    for sample, percentile, n, quantile in result:
        left, right = (
            rates[sample].searchsorted(quantile, side) for side in ("left", "right")
        )
        assert n == len(rates[sample]) and left < right
        assert left - 0.01 * n <= n * percentile / 100 <= right + 0.01 * n + 1


def test_approx_distinct_sites_are_within_five_percent(spark, study):
    sites = valid_sites(study)
    exact = sites.groupby([sites.sample_id.map(label), "chrom"]).site_start.agg(
        ["size", "nunique"]
    )
    result = collect_tuples(quality.approx_distinct_sites(spark, study))
    assert len(result) == len(exact)
    for tissue, chrom, n_rows, estimate in result:
        assert n_rows == exact["size"][tissue, chrom]
        assert estimate == pytest.approx(exact["nunique"][tissue, chrom], rel=0.05)


def test_saturated_sketch_is_accurate_and_ignores_duplicates(many_positions):
    baseline = estimate_distinct_positions(many_positions).first()
    duplicated = estimate_distinct_positions(
        many_positions.union(many_positions.repartition(3))
    ).first()
    assert (
        baseline.approx_positions
        == duplicated.approx_positions
        == pytest.approx(400_000, rel=0.03)
    )


def test_approx_shared_sites_are_close_to_exact_jaccard(spark, study):
    positions = {
        sample: set(zip(rows.chrom, rows.site_start, strict=True))
        for sample, rows in valid_sites(study).groupby("sample_id")
    }
    result = sorted(collect_tuples(quality.approx_shared_sites(spark, study)))
    assert [row[:2] for row in result] == list(combinations(sorted(positions), 2))
    for a, b, estimate in result:
        exact = len(positions[a] & positions[b]) / len(positions[a] | positions[b])
        assert estimate == pytest.approx(exact, abs=0.05)


def test_saturated_sketches_are_compared_once_per_pair_across_tiles(many_positions):
    result = sorted(collect_tuples(estimate_position_overlap(many_positions)))
    assert [(a[-1], b[-1]) for a, b, _ in result] == list(combinations("01234", 2))
    for a, b, estimate in result:
        shift = int(b[-1]) - int(a[-1])
        assert estimate == pytest.approx((4 - shift) / (4 + shift), abs=0.03)
