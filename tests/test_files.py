"""Tests for reading and writing text files."""

from __future__ import annotations

import bz2
import gzip
import random

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from methylgrid.functions.intervals import REGION_COLUMNS
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.plans import markers, rates
from methylgrid.plans.sql import load_sql
from methylgrid.runtime import create_local_table
from methylgrid.sources import lines
from methylgrid.sources.records import (
    SITE_LAYOUTS,
    parse_lines,
    read_cohort,
    read_matches,
    read_regions,
    read_sites,
)
from methylgrid.sources.sheets import SampleSheet, write_sample_sheet
from methylgrid.sources.sinks import write_bed
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_matrix,
    collect_tuples,
    write_lines,
    read_output_lines,
)

EDGE_CASE_NAMES = ["a.1", "A.1", 'say "x", `y`', "œ /\\ ", "NA", "start"]


def test_parse_lines_assigns_first_matching_status(spark):
    # Synthetic input that includes deliberately malformed lines.
    expected_statuses = {
        "chr1\t1e2\t 101.0 \t.5\tanything\r": "ok",
        "chr1\t1\t9007199254740992\tN/A": "ok",
        "\r": "header",
        "track\t1\t2\t0.5": "header",
        "chr1 1 2 0.5": "too_few_fields",
        "NULL\t1\t2\tx": "bad_interval",
        "chr1\t1\t9007199254740993\t0.5": "bad_interval",
        "chr1\t1\t2.00000000000000001\t0.5": "bad_interval",
        "chr1\t1\t2\t1d": "bad_rate",
        "chr1\t1\t2\t1e999": "bad_rate",
        "chr1\t1\t2\t0.5\r\r": "bad_rate",
        "chr1\t1\t2\t" + "1" * 100_000 + "x": "bad_rate",
    }
    lines_df = create_local_table(
        spark, ([line] for line in expected_statuses), "line_text string"
    )
    parsed_df = parse_lines(lines_df, SITE_LAYOUTS["rate"])
    assert dict(parsed_df.select("line_text", "status").collect()) == expected_statuses


def test_reads_special_character_paths_directories_and_gzip_in_one_scan(
    spark, tmp_path
):
    names = ["a b.bg", "a%20b.bg.gz", "[x]{y}*?.bg", "œ#1+.bg", "folder/part-0"]
    paths = [
        write_lines(tmp_path / name, ["#", f"chr1\t{i}\t9\t0.5"])
        for i, name in enumerate(names)
    ]
    paths[-1] = str(tmp_path / "folder")
    write_lines(tmp_path / "folder" / "_SUCCESS", ["chr1\t0\t1\t1"])
    sites_df = read_sites(spark, [*paths, write_lines(tmp_path / "empty.bg", [])])
    assert_same_rows(
        sites_df, [(path, "chr1", i, 9, 0.5) for i, path in enumerate(paths)]
    )


def test_large_gzip_file_is_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "_LARGE_GZIP_BYTES", 0)
    input_lines = [str(number) for number in range(5000)]
    lines_df = lines.read_lines(
        spark, [write_lines(tmp_path / "large.gz", input_lines)]
    )
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_same_rows(lines_df.select("line_text"), zip(input_lines))


def test_compression_is_detected_from_content(spark, tmp_path):
    data = "\ufeffchr1\t1\t2\t0.5\r\nchré\t3\t4\t1".encode()
    contents = {
        "blocks.bedGraph.bgz": b"".join(map(gzip.compress, (data[:9], data[9:], b""))),
        "packed [1].bedGraph": gzip.compress(data),
        "plain 1%.gz": data,
        "other.gz": bz2.compress(data),
        "honest.gz": gzip.compress(data),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    paths = [str(tmp_path / name) for name in contents]
    sites = [("chr1", 1, 2, 0.5), ("chré", 3, 4, 1.0)]
    assert_same_rows(
        read_sites(spark, paths), [(path, *site) for path in paths for site in sites]
    )


@pytest.mark.parametrize("name", ["cut.bgz", "cut.gz"])
def test_corrupt_site_file_raises_error_with_file_name(spark, tmp_path, name):
    # Deliberately truncate the gzip stream.
    (tmp_path / name).write_bytes(gzip.compress(b"chr1\t1\t2\t0.5\n" * 999)[:-12])
    with pytest.raises((PySparkException, Py4JJavaError), match=name):
        read_sites(spark, [str(tmp_path / name)]).count()


def test_missing_and_hidden_files_raise_instead_of_reading_as_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="gone.bg"):
        read_sites(spark, [str(tmp_path / "gone.bg")])
    with pytest.raises(ValueError, match="_hidden.bg"):
        read_sites(spark, [write_lines(tmp_path / "_hidden.bg", ["chr1\t1\t2\t0.5"])])


def test_samples_can_share_a_file_in_rate_and_count_modes(spark, tmp_path):
    path = write_lines(tmp_path / "six.bg", ["chr1\t1\t2\t75\t3\t1"])
    sheet = SampleSheet({"a": path, "b": path})
    for mode, values in {"rate": (75.0,), "count": (3.0, 1.0)}.items():
        expected = [(sample, "chr1", 1, 2, *values) for sample in "ab"]
        assert_same_rows(read_cohort(spark, sheet, mode), expected)


def test_sample_sheet_preserves_names_and_order_and_ignores_extra_columns(
    spark, tmp_path
):
    paths = {name: f"/data/{name}" for name in EDGE_CASE_NAMES}
    write_sample_sheet(spark, paths, str(tmp_path / "sheet.csv"))
    sheet = SampleSheet.read(spark, str(tmp_path / "sheet.csv"))
    assert list(sheet.paths.items()) == list(paths.items())

    header = "\ufeffbedgraph_file_path,note,sample\r"
    csv_lines = [header, "/x,-,b\r", ",-,a\r", "/y,-,b\r", "/z,-,a\r"]
    sheet = SampleSheet.read(spark, write_lines(tmp_path / "exported.csv", csv_lines))
    assert list(sheet.paths.items()) == [("b", "/x"), ("a", "/z")]
    statuses = {row["sheet_row"]: row["status"] for row in sheet.unusable}
    assert statuses == {2: "no_path", 3: "repeated_name"}


def test_matrix_round_trips_between_array_and_wide_formats(spark):
    matrix = make_matrix(
        spark, [[0.5, np.nan, 0, 1, 80], [np.nan] * 5], EDGE_CASE_NAMES[1:]
    )
    assert matrix.wide().columns == [*REGION_COLUMNS, *EDGE_CASE_NAMES[1:]]
    assert_same_rows(
        RegionMatrix.from_wide(matrix.wide()).cells(), collect_tuples(matrix.cells())
    )
    with pytest.raises(ValueError, match="clash"):
        make_matrix(spark, [[0, 1]], EDGE_CASE_NAMES[:2]).wide()


def test_wide_cohort_matrix_contains_all_regions_and_rates(spark, realistic):
    wide_pdf = (
        rates.cohort_wide_matrix(spark, realistic)
        .toPandas()
        .set_index(list(REGION_COLUMNS))
    )
    means = connect_duckdb(realistic).execute(load_sql("region_mean_rates")).fetchall()
    regions = (
        connect_duckdb(realistic).execute(load_sql("region_coverage_report")).fetchall()
    )
    assert sorted(wide_pdf.index) == sorted(row[:3] for row in regions)
    assert wide_pdf.columns.tolist() == sorted({row[0] for row in means})
    non_null_rates = [
        (*row[1:4], row[0], row[5]) for row in means if row[5] is not None
    ]
    assert_same_rows(
        [(*key, rate) for key, rate in wide_pdf.stack().items()], non_null_rates
    )


def test_written_matches_are_valid_matched_site_files(spark, awkward, tmp_path):
    matched_df = rates.extract_region_sites(spark, awkward, str(tmp_path / "out"))
    assert not any(
        "site_calls" in file for file in matched_df.inputFiles()
    ), "sites are scanned again"
    partition_dirs = [str(path) for path in (tmp_path / "out").glob("name=*")]
    assert len(partition_dirs) == matched_df.select("sample_id").distinct().count()
    columns = [
        *REGION_COLUMNS,
        "double(site_start)",
        "double(meth_count)",
        "double(unmeth_count)",
    ]
    actual_df = read_matches(spark, partition_dirs, "count").selectExpr(*columns)
    assert_same_rows(actual_df, collect_tuples(matched_df.selectExpr(*columns)))
    assert any(
        line.endswith('\tname\t\t"q"\ta\\b')
        for path in partition_dirs
        for line in read_output_lines(path)
    )


@pytest.mark.usefixtures("many_slices")
def test_exported_markers_are_a_valid_region_list_in_line_order(
    spark, awkward, tmp_path, caplog
):
    exported_df = markers.export_marker_bed(
        spark, awkward, output_dir=str(tmp_path / "bed")
    )
    ordered_regions = collect_tuples(
        exported_df.orderBy("line_pos").select(*REGION_COLUMNS)
    )
    assert read_output_lines(tmp_path / "bed") == [
        "\t".join(map(str, region)) for region in ordered_regions
    ]
    # One marker in this atlas has a negative start. It is exported unchanged but is not a valid region.
    assert (
        ordered_regions[0] == ("chr1", -5, 950)
        and "such as chr1--5-950, are invalid" in caplog.text
    )
    assert_same_rows(
        read_regions(spark, str(tmp_path / "bed")).drop("extra"), ordered_regions[1:]
    )


def test_write_bed_parses_coordinates_from_region_ids(spark, tmp_path):
    region_ids = ["chr2-5-9", "HLA-A-10-20", "chr10-1-2", "chr2-5-9"]
    write_bed(
        create_local_table(spark, zip(region_ids), "region_id string"),
        str(tmp_path / "bed"),
    )
    assert read_output_lines(tmp_path / "bed") == [
        "HLA-A\t10\t20",
        "chr10\t1\t2",
        "chr2\t5\t9",
    ]
