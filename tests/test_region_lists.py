"""Tests for region sampling, overlap detection and candidate region discovery."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations, pairwise

import numpy as np

from methylgrid.functions.intervals import REGION_COLUMNS
from methylgrid.operators.segmentation import segment_sites
from methylgrid.plans import matrix, quality, rates
from methylgrid.runtime import create_local_table
from methylgrid.sources.tables import SCHEMAS
from tests.awkward_study import INVALID_INTERVALS, EDGE_CASE_RATES
from tests.helpers import (
    assert_same_rows,
    load_atlas_pdf,
    clean_atlas_pdf,
    connect_duckdb,
    collect_tuples,
)


def test_samples_ten_percent_of_regions_per_chromosome(spark, study):
    clean_regions = clean_atlas_pdf(load_atlas_pdf(study)).index.tolist()
    chrom_counts = Counter(chrom for chrom, _, _ in clean_regions)
    sampled = collect_tuples(matrix.draw_heatmap_regions(spark, study))
    assert len(set(sampled)) == len(sampled)
    assert set(sampled) <= {
        (*region, chrom_counts[region[0]]) for region in clean_regions
    }
    assert Counter(row[0] for row in sampled) == {
        c: math.ceil(n / 10) for c, n in chrom_counts.items()
    }


def test_overlapping_region_pairs_match_brute_force(spark, study):
    regions = connect_duckdb(study).execute(
        "SELECT DISTINCT chrom, region_start, region_end FROM dmr_regions"
        " WHERE chrom IS NOT NULL AND 0 <= region_start AND region_start < region_end ORDER BY ALL"
    )
    expected = [
        (*a, *b[1:], min(a[2], b[2]) - b[1], a[1] == b[1] or b[2] <= a[2])
        for a, b in combinations(regions.fetchall(), 2)
        if a[0] == b[0] and b[1] < a[2]
    ]
    assert_same_rows(quality.overlapping_region_pairs(spark, study), expected)


def test_segmentation_recovers_simulated_boundaries(spark, many_slices):
    rng = np.random.default_rng(12)
    # Two adjacent segments differ in one tissue; the third repeats the second after a gap.
    true_segments = {
        (100, 300): (0.95, 0.9, 0.05),
        (300, 500): (0.05, 0.9, 0.05),
        (2000, 2100): (0.05, 0.9, 0.05),
    }
    sites = [
        (f"{tissue}_{replicate}", "chr1", position, position + 1, None, meth, 40 - meth)
        for (start, end), levels in true_segments.items()
        for position in range(start, end, 20)
        for tissue, level in zip(("liver", "lung", "heart"), levels, strict=True)
        for replicate, meth in enumerate(rng.binomial(40, level, 2).tolist())
    ]
    sites += [("liver_0", *interval, 0.5, 20, 20) for interval in INVALID_INTERVALS]
    # Uninformative calls and a position covered by only one tissue must not split a segment.
    sites += [
        ("lung_0", "chr1", 140, 141, rate, None, None)
        for rate in (*EDGE_CASE_RATES, 50.0)
    ]
    sites += [
        ("lung_1", "chr1", 160, 161, 0.0, -1, 900),
        ("lung_1", "chr1", 170, 171, 0.0, 0, 40),
    ]
    result = segment_sites(create_local_table(spark, sites, SCHEMAS["site_calls"]))
    expected = [
        ("chr1", start, end - 19, (end - start) // 20, 3)
        for start, end in true_segments
    ]
    high_spread = result.where("spread > 0.8")
    assert_same_rows(
        high_spread.select(*REGION_COLUMNS, "n_positions", "n_tissues"), expected
    )


def test_segmentation_detects_small_rate_change_at_high_depth(spark):
    rows = [
        ("liver_1", "chr1", pos, pos + 1, None, 300 if pos < 3 else 650)
        for pos in range(6)
    ]
    sites = create_local_table(
        spark, [(*row, 1_000 - row[-1]) for row in rows], SCHEMAS["site_calls"]
    )
    result = segment_sites(sites)
    assert_same_rows(result.select("region_start", "mean_rate"), [(0, 0.3), (3, 0.65)])


def test_segmentation_rescales_all_rates_of_percent_sample_without_counts(spark):
    rows = [
        ("liver_1", "chr1", pos, pos + 1, 0.9 if pos < 3 else 95.0, None, None)
        for pos in range(6)
    ]
    result = segment_sites(create_local_table(spark, rows, SCHEMAS["site_calls"]))
    assert_same_rows(
        result.select("region_start", "mean_rate"), [(0, 0.009), (3, 0.95)]
    )


def test_discovered_regions_are_disjoint_and_recover_known_markers(spark, realistic):
    candidates = sorted(rates.discover_candidate_regions(spark, realistic).collect())
    assert all(
        a.chrom != b.chrom or a.region_end <= b.region_start
        for a, b in pairwise(candidates)
    )

    placental = [
        region
        for region in candidates
        if region.spread > 0.7
        and "placenta" in (region.lowest_label.lower(), region.highest_label.lower())
    ]
    recovered = [
        any(
            r.chrom == chrom and r.region_start < end and start < r.region_end
            for r in placental
        )
        for chrom, start, end in clean_atlas_pdf(
            load_atlas_pdf(realistic), threshold=0.8
        ).index
    ]
    assert np.mean(recovered) >= 0.8
