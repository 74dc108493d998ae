"""Tests that store writes are idempotent and recover from interruptions."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_SCHEMA
from methylgrid.plans import updates
from methylgrid.plans.sql import load_sql
from methylgrid.runtime import create_local_table
from methylgrid.sources.files import HadoopFileSystems
from methylgrid.sources.tables import SCHEMAS
from methylgrid.stores import tables
from methylgrid.stores.matrix import MatrixStore
from methylgrid.stores.rates import ReadTotalStore, RegionRateStore
from methylgrid.stores.tables import ChangeId, StoredTable
from methylgrid.workflows.resume import ResumableRun
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_matrix,
    collect_tuples,
    snapshot_mtimes,
    read_output_lines,
)


@contextmanager
def stop_before_commit():
    """Simulate a failure after a change writes its data files but before it commits."""

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystems, "write_json", raise_interrupted)
        yield


@pytest.fixture
def sites(spark):
    rows = [
        (sample, "chr1", pos, pos + 1, 0.25, 1, 3)
        for sample in "abc"
        for pos in (5, 15, 25)
    ]
    return create_local_table(spark, rows, SCHEMAS["site_calls"])


def make_regions(spark, *starts):
    return create_local_table(
        spark, [("chr1", start, start + 10) for start in starts], REGION_SCHEMA
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["upsert", "append"])
def test_changes_apply_exactly_once_across_compactions(
    spark, tmp_path, monkeypatch, keys
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = StoredTable(
        spark, str(tmp_path / "a [table]"), "key string, value bigint", keys
    )
    assert table.read().isEmpty() and not table.exists()
    rows = [
        (key, i) for i, key in enumerate(["a", None, "a", "b", None, "a", "c", "b"])
    ]
    for i, row in enumerate(rows):
        for sequence in (i, i, 0):
            table.add(
                create_local_table(spark, [row], table.schema),
                ChangeId("feed", sequence),
            )
    assert_same_rows(table.read(), dict(rows).items() if keys else rows)
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_upserts_to_one_bucket_do_not_rewrite_other_buckets(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "key int, value int", ["key"], F.col("key") % 3
    )
    table.add(create_local_table(spark, [(key, 0) for key in range(6)], table.schema))
    untouched_files = table.read({"0", "2"}).inputFiles()
    for value in range(1, tables.MAX_PARTS + 3):
        table.add(create_local_table(spark, [(4, value)], table.schema))
    assert_same_rows(table.read({"1"}), [(1, 0), (4, tables.MAX_PARTS + 2)])
    assert len(table.read({"1"}).inputFiles()) == 3
    assert (
        table.read({"0", "2"}).inputFiles() == untouched_files
        and table.read().count() == 6
    )


def test_matrix_merge_is_atomic_and_idempotent(spark, tmp_path):
    store = MatrixStore(spark, str(tmp_path))
    initial = make_matrix(spark, [[0.1, 0.2], [0.3, 0.4]], ["kept", "redone"])
    store.create(initial)
    incoming = make_matrix(
        spark, [[np.nan, 0.5], [0.6, np.nan], [0.7, 0.8]], ["redone", "new"]
    )

    with stop_before_commit():
        store.merge(incoming.cells(), incoming.samples)
    assert_same_rows(store.read().cells(), collect_tuples(initial.cells()))

    merged = make_matrix(
        spark, [[0.1, np.nan, 0.5], [0.3, 0.6, np.nan]], ["kept", "redone", "new"]
    )
    for _ in range(2):
        store.merge(incoming.cells(), incoming.samples)
        assert_same_rows(store.read().cells(), collect_tuples(merged.cells()))


def test_refresh_computes_only_new_regions(spark, sites, tmp_path):
    store = RegionRateStore(spark, str(tmp_path))
    store.refresh(sites.where("sample_id = 'a'"), make_regions(spark, 0, 10))
    # Change the rates to detect which regions are recomputed from the sites.
    updated_sites = sites.where("sample_id = 'a'").withColumn("meth_rate", F.lit(1.0))
    expected = [("a", "chr1", 10, 20, 0.25, False), ("a", "chr1", 20, 30, 1.0, True)]
    for _ in range(2):
        store.refresh(updated_sites, make_regions(spark, 10, 20))
        assert_same_rows(store.read(), expected)
    store.refresh(updated_sites, make_regions(spark, 20))
    assert_same_rows(store.read(), [("a", "chr1", 20, 30, 1.0, False)])


def test_overlapping_batches_add_each_call_once_despite_failure_between_commits(
    spark, sites, tmp_path, monkeypatch
):
    store = ReadTotalStore(spark, str(tmp_path))
    regions = make_regions(spark, 0)
    store.add(sites.where("sample_id = 'a'"), regions, "cohort")

    def add_batch(*call_ids: int) -> list[tuple]:
        rows = [
            (call_id, "a", "chr1", 5, 6, 10**call_id, 0, None, None)
            for call_id in call_ids
        ]
        store.add_calls(create_local_table(spark, rows, SCHEMAS["call_feed"]), regions)
        return collect_tuples(store.read().select("meth_total"))

    assert add_batch(1, 1) == [(11,)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ReadTotalStore, "_merge", Mock(side_effect=InterruptedError))
        add_batch(1, 2)
    assert add_batch(1, 2, 3) == add_batch(1, 2, 3) == [(1_111,)]


def test_batch_adds_reads_once_despite_failure_and_replay(spark, sites, tmp_path):
    store = ReadTotalStore(spark, str(tmp_path))
    regions = make_regions(spark, 0)
    second_batch = sites.where("sample_id > 'a'")
    store.add(sites.where("sample_id < 'c'"), regions, "first")
    with stop_before_commit():
        store.add(second_batch, regions, "second")
    for _ in range(2):
        store.add(second_batch, regions, "second")
    totals = store.read().select("sample_id", "meth_total", "unmeth_total")
    assert_same_rows(totals, [("a", 1, 3), ("b", 2, 6), ("c", 1, 3)])


def test_run_resumes_after_partial_write_and_is_noop_once_complete(
    spark, sites, tmp_path
):
    run = ResumableRun(spark, str(tmp_path))
    run.begin(["a", "no sites", "b", "c"], make_regions(spark, 0, 90))
    assert not run.advance(sites, max_samples=1)
    with stop_before_commit():
        run.advance(sites)
    assert run.finished_samples() == ["a"]

    mtimes_before = snapshot_mtimes(tmp_path)
    restarted = ResumableRun(spark, str(tmp_path))
    assert restarted.advance(
        sites.withColumn("meth_rate", F.lit(1.0)), samples_per_commit=2
    )
    assert read_output_lines(restarted.matrix_path()) == [
        "chr\tstart\tend\ta\tb\tc",
        "chr1\t0\t10\t0.25\t1.0\t1.0",
        "chr1\t90\t100\tNA\tNA\tNA",
    ]
    mtimes_after = snapshot_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert restarted.advance(sites) and snapshot_mtimes(tmp_path) == mtimes_after


def test_uninterrupted_run_produces_dense_mean_rate_matrix(spark, study):
    conn = connect_duckdb(study)
    means = {
        row[:4]: row[5]
        for row in conn.execute(load_sql("region_mean_rates")).fetchall()
    }
    regions = [
        row[:3] for row in conn.execute(load_sql("region_coverage_report")).fetchall()
    ]
    cells = [
        (sample, *region)
        for sample in {cell[0] for cell in means}
        for region in regions
    ]

    expected = [(*cell, means.get(cell), False) for cell in cells]
    assert_same_rows(updates.finish_cohort_matrix(spark, study), expected)
