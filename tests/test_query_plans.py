"""Test the physical plan properties that queries need to scale to large cohorts."""

from __future__ import annotations

import re

import numpy as np
import pytest
from methylgrid.operators.repairs import harmonise_sites
from methylgrid.plans import inputs, markers, quality, rates
from methylgrid.runtime import BROADCAST_BYTES_KEY
from methylgrid.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_sites_are_pruned_joined_by_bin_and_aggregated_before_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(rates.region_mean_rates(spark, awkward))
    assert re.search(r"BroadcastHashJoin\nLeft keys \[1\]: .*chrom.*_site_bin", plan)
    assert "GreaterThanOrEqual(site_start,0)" in plan
    assert not re.search("meth_count|extra|NestedLoop|Cartesian|Python|Arrow", plan)
    assert not any("site_start" in columns for columns in shuffled_columns(plan))


def test_regions_above_broadcast_threshold_use_salted_join(
    spark, configure, awkward, plan_of
):
    configure(BROADCAST_BYTES_KEY, "100")
    plan = plan_of(rates.region_mean_rates(spark, awkward))
    assert "_site_salt" in plan and not re.search("Broadcast|meth_count", plan)


def test_target_contrast_shuffles_only_to_deduplicate(spark, awkward, plan_of):
    plan = plan_of(markers.target_contrast(spark, awkward))
    assert len(shuffled_columns(plan)) == 1
    assert "PushedFilters: [In(chrom" in plan and "Join" not in plan


def test_pairwise_queries_avoid_windows_and_driver_side_enumeration(
    spark, awkward, plan_of
):
    assert "Window" not in plan_of(quality.sample_correlations(spark, awkward))
    assert "LocalTableScan" not in plan_of(
        markers.tissue_pair_contrasts(spark, awkward)
    )


def test_correlations_reuse_group_by_partitioning(spark, awkward, plan_of, monkeypatch):
    monkeypatch.setattr("methylgrid.runtime.ROWS_PER_PARTITION", 1)
    n_sites = read_table(spark, awkward, "site_calls").count()
    plan = plan_of(quality.sample_correlations(spark, awkward))
    assert sum("meth_rate" in columns for columns in shuffled_columns(plan)) == 1
    assert re.search(
        rf"hashpartitioning\(chrom#\d+, site_start#\d+L, {n_sites}\)", plan
    )
    assert "Sort" not in plan


def test_correlations_use_tiling_for_many_samples(spark, awkward, plan_of, monkeypatch):
    monkeypatch.setattr("methylgrid.operators.sample_pairs._FEW_SAMPLES", 2)
    plan = plan_of(quality.sample_correlations(spark, awkward))
    assert any("chunk_a" in columns for columns in shuffled_columns(plan))


def test_top_markers_limit_is_applied_before_shuffle(spark, awkward, plan_of):
    assert "row_number(), 25, Partial" in plan_of(
        markers.top_markers_per_tissue(spark, awkward)
    )


def test_lines_are_split_once_without_shuffle(spark, awkward, plan_of):
    plan = plan_of(inputs.read_count_sites(spark, awkward).where("site_start > 5"))
    assert plan.count("split(") == 1 and "Exchange" not in plan


def test_harmonise_sites_shuffles_once(spark, awkward, plan_of):
    plan = plan_of(harmonise_sites(read_table(spark, awkward, "site_calls")))
    assert len(shuffled_columns(plan)) == 1


def test_positions_are_grouped_in_partitions_of_bounded_size(
    spark, awkward, plan_of, monkeypatch
):
    monkeypatch.setattr("methylgrid.runtime.ROWS_PER_PARTITION", 1)
    n_sites = read_table(spark, awkward, "site_calls").count()
    plan = plan_of(markers.site_level_markers(spark, awkward))
    (columns,) = shuffled_columns(plan)
    assert "meth_rate" in columns
    assert re.search(
        rf"hashpartitioning\(chrom#\d+, site_start#\d+L, {n_sites}\)", plan
    )
