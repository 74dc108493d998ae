"""Tests that streaming results are independent of arrival order, batching, restarts and replays."""

from __future__ import annotations

import re
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from methylgrid.operators.ordering import SlicedWindow
from methylgrid.plans import live
from methylgrid.plans.sql import load_sql
from methylgrid.sources.lines import stream_lines
from methylgrid.sources.tables import read_table
from methylgrid.stores import tables
from methylgrid.streaming.calls import read_ingested_calls
from methylgrid.streaming.files import start_file_rates
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    measure_shuffle_bytes,
    write_lines,
)

FEEDS = {
    "stream_region_rates": "call_feed",
    "stream_hourly_yield": "call_feed",
    "stream_depth_reached": "call_feed",
    "stream_marker_scores": "call_feed",
    "stream_site_files": "bedgraph_lines",
    "stream_marker_set": "rate_records",
}


class Feed:
    """A copy of a study in which one table starts empty and is populated file by file."""

    def __init__(self, study: str, table: str, folder: Path) -> None:
        self.study = str(folder / "study")
        self.output = str(folder / "output")
        shutil.copytree(
            study, self.study, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        self.rows = pq.read_table(Path(study) / f"{table}.parquet")
        self.inbox = Path(self.study) / f"{table}.parquet"
        self.inbox.mkdir()

    def deliver(self, rows: pa.Table) -> None:
        pq.write_table(rows, self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")

    def deliver_half(self, offset: int) -> None:
        self.deliver(self.rows.take(np.arange(offset, len(self.rows), 2)))

    def deliver_rows(self, *rows: tuple) -> None:
        records = [dict(zip(self.rows.column_names, row, strict=True)) for row in rows]
        self.deliver(pa.Table.from_pylist(records, self.rows.schema))


def make_timed_call(call_id, sample, second, meth, unmeth) -> tuple:
    event_time = (
        None if second is None else datetime(2025, 1, 1) + timedelta(seconds=second)
    )
    return (
        call_id,
        sample,
        "chrX",
        150,
        151,
        meth,
        unmeth,
        event_time,
        datetime(2025, 2, 1),
    )


def test_ingestion_stores_each_call_once_across_restarts(
    spark, configure, awkward, tmp_path
):
    configure("spark.sql.session.timeZone", "America/New_York")
    feed = Feed(awkward, "call_feed", tmp_path)
    assert live.stream_call_intake(spark, feed.study, feed.output).isEmpty()
    feed.deliver_half(1)
    live.stream_call_intake(spark, feed.study, feed.output)
    feed.deliver(feed.rows)
    result = live.stream_call_intake(spark, feed.study, feed.output)

    assert_matches_sql(result, awkward, load_sql("stream_call_intake"))
    routes_by_table = {
        "sites": {"accepted"},
        "set_aside": {"invalid", "untimed", "late"},
    }
    for table, routes in routes_by_table.items():
        assert {
            row.route
            for row in read_ingested_calls(spark, feed.output, table).collect()
        } == routes


def test_late_calls_update_or_retract_depth_reached_time(spark, awkward, tmp_path):
    feed = Feed(awkward, "call_feed", tmp_path)

    def make_call(call_id, sample, hour, meth, unmeth):
        timestamp = datetime(2025, 1, 1, hour)
        return (call_id, sample, "chrX", 150, 151, meth, unmeth, timestamp, timestamp)

    def run_stream():
        result = live.stream_depth_reached(spark, feed.study, feed.output)
        return result.selectExpr("sample_id", "hour(reached_at)", "n_reads")

    feed.deliver_rows(
        make_call(1, "a", 5, 20, 0),
        make_call(2, "a", 9, 5, 5),
        make_call(3, "b", 9, 30, 0),
    )
    assert_same_rows(run_stream(), [("a", 9, 30), ("b", 9, 30)])
    feed.deliver_rows(
        make_call(4, "a", 1, 12, None),
        make_call(5, "a", 5, 1, 0),
        make_call(6, "b", 1, -1, 0),
    )
    assert_same_rows(run_stream(), [("a", 5, 33)])


def test_calls_are_shuffled_once_to_deduplicate_and_once_to_sum_depths(
    spark, awkward, tmp_path
):
    feed = Feed(awkward, "call_feed", tmp_path)
    rng = np.random.default_rng(4)
    random_rows = rng.integers(0, [50, 1_000_000, 20, 20], (30_000, 4)).tolist()
    feed.deliver_rows(
        *(
            make_timed_call(i, f"s{n}", *rest)
            for i, (n, *rest) in enumerate(random_rows)
        )
    )
    calls = read_table(spark, feed.study, "call_feed").repartition("call_id")
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, calls.write.format("noop").mode("append").save
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: live.stream_depth_reached(spark, feed.study, feed.output)
    )
    assert shuffle_bytes < 2.2 * single_shuffle_bytes


def test_only_skewed_cell_uses_sliced_window(
    spark, many_slices, awkward, tmp_path, monkeypatch
):
    feed = Feed(awkward, "call_feed", tmp_path)
    captured_args = []
    original_over = SlicedWindow.over
    samples = ["busy" if i % 5 == 0 else f"s{i % 100}" for i in range(2_000)]
    feed.deliver_rows(
        *(make_timed_call(i, name, i, i % 3, 1) for i, name in enumerate(samples))
    )
    monkeypatch.setattr(
        SlicedWindow,
        "over",
        lambda *args: captured_args.append(args) or original_over(*args),
    )
    result = live.stream_depth_reached(spark, feed.study, feed.output)
    assert_matches_sql(result, feed.study, load_sql("stream_depth_reached"))
    assert_same_rows(captured_args[0][0].groupBy("sample_id").count(), [("busy", 400)])


@pytest.mark.parametrize("n_others", [0, 2_000], ids=["large cells", "small cells"])
def test_edge_case_calls_are_counted_consistently_across_cell_sizes(
    spark, many_slices, awkward, tmp_path, n_others
):
    feed = Feed(awkward, "call_feed", tmp_path)
    tied_times = [
        ("a", 1, 40, 0),
        ("a", 1, -20, 0),
        ("a", 2, None, 10),
        ("a", 2, 10, None),
    ]
    null_fields = [
        ("b", 1, None, None),
        ("b", None, 50, 0),
        ("b", 3, None, 30),
        ("b", 4, -9, 0),
    ]
    blank_ids = [(None, 1, 50, 0), (None, 2, 50, 0), ("", 5, 15, 0), ("", 6, 15, 0)]
    others = [("other", second, 0, 0) for second in range(n_others)]
    calls = [
        make_timed_call(i, *call)
        for i, call in enumerate(tied_times + null_fields + blank_ids + others)
    ]
    feed.deliver_rows()
    assert live.stream_depth_reached(spark, feed.study, feed.output).isEmpty()
    feed.deliver_rows(*calls, *calls)
    result = live.stream_depth_reached(spark, feed.study, feed.output)
    assert_same_rows(
        result.selectExpr("sample_id", "second(reached_at)", "n_reads", "meth_rate"),
        [("a", 2, 40, 0.75), ("b", 3, 30, 0.0), ("", 6, 30, 1.0)],
    )


def test_calls_with_same_timestamp_are_logged_as_one_row(spark, awkward, tmp_path):
    feed = Feed(awkward, "call_feed", tmp_path)
    feed.deliver_rows(*(make_timed_call(i, "a", i // 10, i % 2, 1) for i in range(50)))
    result = live.stream_depth_reached(spark, feed.study, feed.output)
    assert_matches_sql(result, feed.study, load_sql("stream_depth_reached"))
    log_files = (Path(feed.output) / "reads").rglob("*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in log_files) == 5


def test_new_target_sample_retracts_markers_it_does_not_cover(spark, awkward, tmp_path):
    feed = Feed(awkward, "rate_records", tmp_path)

    def count_markers():
        return live.stream_marker_set(spark, feed.study, feed.output).count()

    feed.deliver_rows(
        ("/r/placenta_8", "chr1", 1, 2, 1.0), ("/r/heart", "chr1", 1, 2, 0.0)
    )
    assert count_markers() == 1
    feed.deliver_rows(("/r/placenta_9", "chrX", 1, 2, None))
    assert count_markers() == 0
    feed.deliver_rows(("/r/placenta_9", "chr1", 1, 2, 0.9))
    assert count_markers() == 1


def test_running_query_processes_text_files_as_they_arrive(spark, awkward, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = stream_lines(spark, str(input_dir))
    regions = read_table(spark, awkward, "dmr_regions")
    job = start_file_rates(
        lines, regions, str(tmp_path / "output"), every="100 milliseconds"
    )
    try:
        for name, rate in (("a.bg", 0.25), ("b.bg.gz", 0.75)):
            write_lines(tmp_path / name, ["track", f"chrX\t150\t151\t{rate}"])
            (tmp_path / name).rename(input_dir / name)
            job.query.processAllAvailable()
    finally:
        job.query.stop()
    result = job.read().selectExpr("substring_index(file_path, '/', -1)", "meth_rate")
    assert_same_rows(result, [("a.bg", 0.25), ("b.bg.gz", 0.75)])
