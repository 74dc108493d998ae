"""Test that the binned interval join returns exactly the same pairs as a nested loop join."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from methylgrid.functions.intervals import REGION_SCHEMA
from methylgrid.operators.overlap import BinnedRegions, overlap_join
from methylgrid.plans import live, quality, rates
from methylgrid.plans.sql import load_sql
from methylgrid.runtime import BROADCAST_BYTES_KEY, create_local_table
from tests.awkward_study import INVALID_INTERVALS
from tests.helpers import assert_matches_sql, collect_tuples

SITE_SCHEMA = "chrom string, site_start bigint, site_end bigint"
# Coordinates at and around the boundaries of every bin width and length class.
BOUNDARY_POSITIONS = [
    boundary + offset
    for boundary in (1, 1 << 10, 1 << 11, 1 << 16, 1 << 20, 1 << 26, 1 << 40, 2**63 - 2)
    for offset in (-1, 0, 1)
]
intervals = st.lists(
    st.tuples(
        st.sampled_from(["chr1", "Chr1"]),
        st.sampled_from(BOUNDARY_POSITIONS),
        st.sampled_from(BOUNDARY_POSITIONS),
    ),
    max_size=30,
)


def is_valid(interval) -> bool:
    return None not in interval and 0 <= interval[1] <= interval[2]


def nested_loop_join(sites, regions) -> Counter:
    def pad_if_empty(_, start, end):
        return (start - 1, end + 1) if start == end else (start, end)

    return Counter(
        (*site, *region[1:])
        for site in filter(is_valid, sites)
        for region in filter(is_valid, regions)
        if site[0] == region[0]
        and pad_if_empty(*site)[0] < pad_if_empty(*region)[1]
        and pad_if_empty(*region)[0] < pad_if_empty(*site)[1]
    )


def run_overlap_join(spark, sites, regions, **options) -> Counter:
    input_dfs = create_local_table(spark, sites, SITE_SCHEMA), create_local_table(
        spark, regions, REGION_SCHEMA
    )
    return Counter(collect_tuples(overlap_join(*input_dfs, **options)))


@settings(max_examples=12, deadline=None, database=None)
@given(sites=intervals, regions=intervals)
def test_overlap_join_matches_nested_loop_join(spark, sites, regions):
    assert run_overlap_join(spark, sites, regions) == nested_loop_join(sites, regions)


@pytest.mark.parametrize("budget", ["0", "1000000000"], ids=["shuffled", "broadcast"])
def test_all_bin_boundary_combinations_with_duplicates(spark, configure, budget):
    configure(BROADCAST_BYTES_KEY, budget)
    spans = [
        ("chr1", start, end)
        for start in BOUNDARY_POSITIONS
        for end in BOUNDARY_POSITIONS
    ] + INVALID_INTERVALS
    sites, regions = (spans + random.Random(seed).sample(spans, 50) for seed in (1, 2))
    expected = nested_loop_join(sites, regions)
    assert run_overlap_join(spark, sites, regions) == expected

    invalid_rows = Counter((*site, None, None) for site in sites if not is_valid(site))
    assert (
        run_overlap_join(spark, sites, regions, keep_invalid=True)
        == expected + invalid_rows
    )


def test_adjacent_intervals_match_only_when_one_has_zero_length(spark):
    regions = [("chr1", 0, 100), ("chr1", 100, 200)]
    assert set(
        run_overlap_join(spark, [("chr1", 99, 100), ("chr1", 100, 100)], regions)
    ) == {
        ("chr1", 99, 100, 0, 100),
        ("chr1", 100, 100, 0, 100),
        ("chr1", 100, 100, 100, 200),
    }


def test_detects_skewed_bin_among_uniform_regions(spark):
    uniform_regions = [
        ("chr1", start, start + 300) for start in range(0, 2_000_000, 500)
    ]
    skewed_regions = [("chr1", 100, end) for end in range(200, 500)]
    assert not BinnedRegions(
        create_local_table(spark, uniform_regions, REGION_SCHEMA)
    ).is_crowded
    assert BinnedRegions(
        create_local_table(spark, uniform_regions + skewed_regions, REGION_SCHEMA)
    ).is_crowded


@pytest.mark.parametrize(
    "query",
    [rates.region_pooled_rates, live.stream_region_rates, quality.repeated_site_audit],
)
def test_results_match_sql_with_broadcast_disabled(spark, configure, awkward, query):
    configure(BROADCAST_BYTES_KEY, "0")
    assert_matches_sql(query(spark, awkward), awkward, load_sql(query.__name__))
