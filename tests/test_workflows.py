"""Tests for the file-based entry points, using a cohort small enough to verify by hand."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from methylgrid.runtime import ScratchTable
from methylgrid.sources.sheets import derive_sample_names
from methylgrid.stores.sites import SiteStore
from methylgrid.workflows.ingest import ingest_sites
from tests.helpers import assert_same_rows, write_lines

# Synthetic cohort with a few deliberately malformed lines.
BED = [
    "chr1 100 200 a",
    "chr1 150 300",
    "chr2 0 50",
    "chr10 500 600",
    "chrX 10 20",
    "chr2 0 50 b",
    "chr3 9 1",
]
SITES = {
    "placenta_1": [
        "track type=bedGraph",
        "chr1 99 100 0.5 1 1",
        "chr1 100 101 1.0 2 0",
        "chr1 160 161 0.75 6 2",
        "chr1 200 201 0.25 1 3",
        "chr2 49 51 0.0 0 0",
        "chrX 10 11 1.0 4 0",
    ],
    "placenta_2": [
        "chr1 120 121 1.0 4 0",
        "chr1 250 251 0.5 2 2",
        "chr1 130 131 high x 1",
    ],
    "liver_1": ["chr1 110 111 0.0 0 4\r", "chr1 260 261 0.25 1 3", "chr2 5 6 0.5 1 1"],
    "fetal_liver_1": ["chr1 110 111 1.0 4 0"],
    "placenta_3": ["1 110 111 1.0 4 0"],
}
MATRIX = [
    "chr start end placenta_1 placenta_2 liver_1 fetal_liver_1",
    "chr1 100 200 0.875 1.0 0.0 1.0",
    "chr1 150 300 0.5 0.5 0.25 NA",
    "chr10 500 600 NA NA NA NA",
    "chr2 0 50 0.0 NA 0.5 NA",
    "chrX 10 20 1.0 NA NA NA",
]


def to_tab_separated(lines: list[str]) -> list[str]:
    return [line.replace(" ", "\t") for line in lines]


def write_sample_sheet(
    folder: Path, sites: dict[str, list[str]], *extra_rows: str
) -> str:
    rows = [
        name + "," + write_lines(folder / f"{name}.bg.gz", to_tab_separated(lines))
        for name, lines in sites.items()
    ]
    return write_lines(
        folder / "sheet.csv", ["sample,bedgraph_file_path", *rows, *extra_rows]
    )


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> tuple[str, str]:
    folder = tmp_path_factory.mktemp("inputs")
    sheet = write_sample_sheet(folder, SITES, "liver_1,/elsewhere")
    return sheet, write_lines(folder / "regions.bed", to_tab_separated(BED))


@pytest.fixture
def matrix_file(tmp_path) -> str:
    return write_lines(tmp_path / "matrix.tsv", to_tab_separated(MATRIX))


def test_derives_unique_sample_names_from_file_paths():
    names_by_path = {
        "/in/liver_1.bedGraph.gz": "liver_1",
        "out/name=lung_2.v1-0A9F/": "lung_2.v1",
        "/a/twin.bed": "/a/twin.bed",
        "twin": "twin",
        "/in/.gz": "/in/.gz",
    }
    assert derive_sample_names(names_by_path) == names_by_path


def test_reingesting_sample_overwrites_its_sites(spark, inputs, tmp_path):
    table_path = str(tmp_path / "sites")
    summary = ingest_sites(spark, inputs[0], table_path).where(
        "sample_id LIKE 'placenta%'"
    )
    assert_same_rows(
        summary.drop("file_path"),
        [
            ("placenta_1", 7, 1, 0, 6, 3.5 / 6),
            ("placenta_2", 3, 0, 1, 2, 0.75),
            ("placenta_3", 1, 0, 0, 1, 1.0),
        ],
    )
    updated_sheet = write_sample_sheet(
        tmp_path, {"placenta_1": ["chr9 1 2 NA"], "liver_1": []}
    )
    ingest_sites(spark, updated_sheet, table_path)
    with pytest.raises(FileNotFoundError):
        ingest_sites(
            spark,
            write_sample_sheet(tmp_path, {"placenta_2": []}, "lung_1,/absent"),
            table_path,
        )
    assert_same_rows(
        SiteStore(spark, table_path).sites().groupBy("sample_id").count(),
        [("placenta_1", 1), ("placenta_2", 2), ("placenta_3", 1), ("fetal_liver_1", 1)],
    )
    rejected = [("placenta_2", *to_tab_separated(SITES["placenta_2"][2:]), "bad_rate")]
    assert_same_rows(SiteStore(spark, table_path).rejected_lines(), rejected)


def test_ingests_read_counts(spark, tmp_path):
    sheet = write_sample_sheet(tmp_path, {"liver_1": SITES["liver_1"]})
    assert ingest_sites(spark, sheet, str(tmp_path), "count").first().mean_rate == 0.2
    stored = SiteStore(spark, str(tmp_path), "count").sites(["liver_1"])
    assert_same_rows(
        stored.select("meth_count", "unmeth_count"), [(0.0, 4), (1.0, 3), (1.0, 1)]
    )
