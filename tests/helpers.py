"""Independent, deliberately naive reference implementations and helpers for comparing results."""

from __future__ import annotations

import gzip
import math
import re
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from methylgrid.functions.intervals import REGION_COLUMNS, REGION_SCHEMA
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.runtime import create_local_table
from methylgrid.sources.tables import SCHEMAS


def connect_duckdb(study_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the study's tables loaded."""
    connection = duckdb.connect()
    for name in [*SCHEMAS, "atlas_matrix"]:
        connection.from_arrow(
            pq.read_table(Path(study_dir) / f"{name}.parquet")
        ).create(name)
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def is_close(actual, expected) -> bool:
    """Compare values recursively, with a tolerance for floating-point error."""
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.7f}" if isinstance(value, float) else repr(value) for value in row
        ]

    actual = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=sort_key,
    )
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert is_close(actual_row, expected_row), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, study_dir: str, query: str) -> None:
    """Assert that ``df`` is non-empty and has the same columns and rows as the DuckDB query."""
    expected = connect_duckdb(study_dir).execute(query)
    assert df.columns == [column[0] for column in expected.description]
    rows = expected.fetchall()
    assert rows, "the study gives this query nothing to do"
    assert_same_rows(df, rows)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Return the lines of a directory's part files, concatenated in filename order."""
    parts = sorted(Path(str(output_dir).removeprefix("file:")).glob("part-*"))
    return b"".join(part.read_bytes() for part in parts).decode().split("\n")[:-1]


def write_lines(path: Path, lines: list[str]) -> str:
    """Write a text file, gzipped if the suffix is ``.gz``, and return its path."""
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def snapshot_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def make_matrix(spark, values, samples=None, spacing: int = 10) -> RegionMatrix:
    """Build a matrix with one chr1 region per row of ``values``, converting NaN to null."""
    values = np.asarray(values, float)
    rows = [
        (
            "chr1",
            i * spacing,
            i * spacing + 5,
            [None if math.isnan(v) else v for v in rates],
        )
        for i, rates in enumerate(values.tolist())
    ]
    samples = samples or [f"tissue_{i}" for i in range(values.shape[1])]
    df = create_local_table(spark, rows, f"{REGION_SCHEMA}, rates array<double>")
    return RegionMatrix(df, tuple(samples))


def label(sample: str) -> str:
    """Extract the tissue label from a sample name."""
    return re.sub(r"_[0-9].*", "", sample)


def load_atlas_pdf(study_dir: str) -> pd.DataFrame:
    """Load the deduplicated non-fetal atlas, sorted by region and tissue, with NaN for missing."""
    atlas = pd.read_parquet(Path(study_dir) / "atlas_matrix.parquet").drop_duplicates(
        list(REGION_COLUMNS)
    )
    atlas = (
        atlas.set_index(list(REGION_COLUMNS))
        .sort_index()
        .replace([np.inf, -np.inf], np.nan)
    )
    non_fetal_samples = [
        sample for sample in atlas.columns if "fetal" not in label(sample)
    ]
    return atlas[sorted(non_fetal_samples, key=lambda sample: (label(sample), sample))]


def clean_atlas_pdf(
    atlas: pd.DataFrame, threshold: float | None = None
) -> pd.DataFrame:
    """Filter to autosomal regions with placenta coverage, and to markers if given a threshold."""
    is_placenta = atlas.columns.map(label) == "placenta"
    placenta = atlas.loc[:, is_placenta]
    others = atlas.loc[:, ~is_placenta]
    mask = placenta.isna().mean(axis=1) <= 0.1
    mask &= atlas.index.get_level_values(0).isin([f"chr{n}" for n in range(1, 23)])
    if threshold is not None:
        mask &= (placenta.mean(axis=1) - others.mean(axis=1)).abs() > threshold + 1e-9
    return atlas[mask]


def naive_pairwise_distances(points) -> np.ndarray:
    """Compute pairwise Euclidean distances by direct subtraction, treating NaN as 0."""
    points = np.nan_to_num(np.asarray(points, float))
    return np.array([np.linalg.norm(points - point, axis=1) for point in points])


def naive_linkage(distances: np.ndarray) -> list[tuple]:
    """Compute average linkage by merging the closest pair, breaking ties by lowest leaf index."""
    n = len(distances)
    sums = distances.copy()
    sizes = np.ones(n, int)
    node_ids = list(range(n))
    np.fill_diagonal(sums, np.inf)
    means = sums.round(12)
    merges = []
    for new_id in range(n, 2 * n - 1):
        a, b = divmod(int(means.argmin()), n)
        distance = float(sums[a, b] / (sizes[a] * sizes[b]))
        merges.append(
            (
                new_id,
                *sorted((node_ids[a], node_ids[b])),
                distance,
                int(sizes[a] + sizes[b]),
            )
        )
        node_ids[a], sizes[a] = new_id, sizes[a] + sizes[b]
        sums[a] = sums[:, a] = sums[a] + sums[b]
        sums[b] = sums[:, b] = means[b] = means[:, b] = np.inf
        means[a] = means[:, a] = (sums[a] / (sizes[a] * sizes)).round(12)
    return merges


def cut_dendrogram(
    merges: list[tuple], max_distance: float = math.inf
) -> list[list[int]]:
    """Cut the dendrogram at ``max_distance`` and return each cluster's leaves, left to right."""
    clusters = {leaf: [leaf] for leaf in range(len(merges) + 1)}
    for node, left, right, distance, _ in merges:
        if round(distance, 12) <= max_distance:
            clusters[node] = clusters.pop(left) + clusters.pop(right)
    return list(clusters.values())


def leaf_positions(points) -> list[int]:
    """Return each row's position in the leaf order of the average-linkage dendrogram."""
    (order,) = cut_dendrogram(naive_linkage(naive_pairwise_distances(points)))
    return np.argsort(order).tolist()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes written by the jobs that ``action`` triggers."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - bytes_before
