"""Tests that workflows accept repaired data and that repairs are reported."""

from __future__ import annotations

import json

import pytest

from methylgrid.functions.intervals import REGION_SCHEMA, SITE_COLUMNS
from methylgrid.operators.repairs import (
    select_best_matches,
    count_repairs,
    match_by_reciprocal_overlap,
    harmonise_sites,
    filter_transferable_records,
)
from methylgrid.plans import repairs
from methylgrid.runtime import create_local_table
from methylgrid.sources.records import read_cohort
from methylgrid.sources.sheets import SampleSheet
from methylgrid.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, collect_tuples


def test_harmonise_repairs_chrom_names_scales_and_duplicates_idempotently(spark):
    rows = [
        ("a", "1", 5, 6, 50.0, 1, 1),
        ("a", "Chr1 ", 5, 6, 50.0, 1, 1),
        ("a", "chr1", 5, 6, 1.0, -1, 99),
        ("a", "chr1", 9, 6, 1.0, 1, 1),
        ("b", "chrX", 5, 6, float("nan"), None, None),
    ]
    sites = create_local_table(spark, rows, SCHEMAS["site_calls"])
    repaired = harmonise_sites(sites)
    expected = [
        ("a", "chr1", 5, 6, 0.255, 1, 100),
        ("b", "chrX", 5, 6, None, None, None),
    ]
    assert_same_rows(repaired, [(*expected[0], 3, True), (*expected[1], 1, False)])
    assert_same_rows(
        count_repairs(sites, repaired), [("a", 1, 2, 3, 2), ("b", 0, 0, 0, 0)]
    )
    assert_same_rows(
        harmonise_sites(repaired.select(sites.columns)).select(sites.columns), expected
    )


def test_repaired_sites_round_trip_through_sample_sheet(spark, awkward, tmp_path):
    repaired = repairs.harmonise_site_calls(spark, awkward, str(tmp_path))
    reloaded = read_cohort(
        spark, SampleSheet.read(spark, str(tmp_path / "samples.csv"))
    )
    assert_same_rows(
        reloaded,
        collect_tuples(repaired.select("sample_id", *SITE_COLUMNS, "meth_rate")),
    )
    assert any(
        sample["merged"]
        for sample in json.loads((tmp_path / "report.json").read_text())
    )


def test_sites_are_not_rescanned_for_names_or_counts(
    spark, awkward, tmp_path, monkeypatch
):
    source_rows_read = spark.sparkContext.accumulator(0)
    scratch_rows_read = spark.sparkContext.accumulator(0)

    def with_row_counter(df, accumulator):
        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    class CountingScratchTable(repairs.ScratchTable):
        def __init__(self, *args):
            super().__init__(*args)
            self.rows = with_row_counter(self.rows, scratch_rows_read)

    sites = repairs.read_table(spark, awkward, "site_calls")
    monkeypatch.setattr(
        repairs, "read_table", lambda *_: with_row_counter(sites, source_rows_read)
    )
    monkeypatch.setattr(repairs, "ScratchTable", CountingScratchTable)
    repairs.harmonise_site_calls(spark, awkward, str(tmp_path))
    assert source_rows_read.value <= 2 * sites.count()
    assert scratch_rows_read.value <= 3 * harmonise_sites(sites).count()


@pytest.mark.parametrize("samples", ["", "b", "abc"])
def test_samples_without_valid_sites_are_reported_but_omitted_from_sheet(
    spark, tmp_path, samples
):
    rows = [
        *[("a", "1", 5, 6, 50.0, 1, 1)] * 2,
        ("b", None, 5, 6, 50.0, 1, 1),
        ("c", "chr1", None, 6, 50.0, 1, 1),
        ("c", "", 5, 5, None, None, None),
    ]
    sites = create_local_table(
        spark, [row for row in rows if row[0] in samples], SCHEMAS["site_calls"]
    )
    sites.write.parquet(str(tmp_path / "site_calls.parquet"))
    repairs.harmonise_site_calls(spark, str(tmp_path), str(tmp_path / "out"))

    report = json.loads((tmp_path / "out" / "report.json").read_text())
    expected_counts = {"a": (0, 2, 2, 1), "b": (1, 0, 0, 0), "c": (1, 1, 0, 0)}
    fields = ("sample_id", "set_aside", "renamed", "rescaled", "merged")
    assert report == [
        dict(zip(fields, (name, *expected_counts[name]), strict=True))
        for name in samples
    ]
    _, *sheet_lines = (tmp_path / "out" / "samples.csv").read_text().splitlines()
    assert [line.split(",")[0] for line in sheet_lines] == [
        name for name in samples if name != "b"
    ]


def test_rows_with_null_sample_id_are_counted_but_not_repaired(spark):
    rows = [(None, "1", 5, 6, 50.0, 1, 1), ("a", "chr1", 5, 6, 0.5, 1, 1)]
    sites = create_local_table(spark, rows, SCHEMAS["site_calls"])
    repaired = harmonise_sites(sites)
    assert_same_rows(repaired, [(*rows[1], 1, False)])
    assert_same_rows(
        count_repairs(sites, repaired), [(None, 0, 1, 0, 0), ("a", 0, 0, 0, 0)]
    )


def test_selects_best_overlapping_record_per_region(spark):
    interval_rates = [
        (0, 20, 0.1),
        (2, 12, 0.2),
        (4, 14, 0.3),
        (100, 121, 0.4),
        (3, 13, None),
    ]
    records = create_local_table(
        spark, [("f", "chr1", *row) for row in interval_rates], SCHEMAS["rate_records"]
    )
    regions = [("chr1", 3, 13), ("chr1", 10, 20), ("chr1", 100, 110)]
    result = select_best_matches(
        match_by_reciprocal_overlap(
            filter_transferable_records(records),
            create_local_table(spark, regions, REGION_SCHEMA),
        )
    )
    expected = [(3, 9 / 11, 0.2), (10, 0.5, 0.1)]
    assert_same_rows(result.select("region_start", "jaccard", "meth_rate"), expected)
