"""Read, write and validate sample sheets: CSV files that map each sample to its file."""

from __future__ import annotations

import csv
import io
import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from methylgrid.runtime import MAX_SAMPLES, collect_bounded, create_local_table
from methylgrid.sources.files import HadoopFileSystems, escape_glob
from methylgrid.sources.matrix_file import KEY_HEADER

# Required columns of a sample sheet or results manifest.
SHEET_HEADER = ("sample", "bedgraph_file_path")
# Captures a path's base name, without common extensions or the ``name=`` prefix and hex suffix of
# a per-sample partition directory.
_FILE_NAME_PATTERN = re.compile(
    r"(?:.*/(?=[^/]))?(name=)?(?P<name>.*?)"
    r"(?i:\.(?:bedgraph|bed|bg|tsv|txt|gz|bgz|bz2))*(?(1)-[0-9A-F]+)/*",
    re.DOTALL,
)


def read_sample_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV as ``sheet_row``, ``sheet_name``, ``sample_id`` and ``bedgraph_file_path``."""
    HadoopFileSystems(spark).require(path, "sample sheet")
    sheet_df = spark.read.csv(
        escape_glob(path), header=True, multiLine=True, escape='"'
    )
    if not set(SHEET_HEADER) <= set(sheet_df.columns):
        raise ValueError(
            f"The sample sheet {path} needs the columns {' and '.join(SHEET_HEADER)},"
            f" but has {sheet_df.columns}."
        )
    return sheet_df.select(
        (F.monotonically_increasing_id() + 1).alias("sheet_row"),
        F.lit(path).alias("sheet_name"),
        F.col("sample").alias("sample_id"),
        "bedgraph_file_path",
    )


def write_sample_sheet(
    spark: SparkSession, sample_paths: Mapping[str, str], path: str
) -> None:
    """Write samples and their file paths as one CSV file that :func:`read_sample_sheet` accepts."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [SHEET_HEADER, *sample_paths.items()]
    )
    HadoopFileSystems(spark).write_bytes(path, buffer.getvalue().encode())


def derive_sample_names(paths: Iterable[str]) -> dict[str, str]:
    """Map each path to a sample name: its stem, or the full path if that is empty or not unique."""
    stems = {path: _FILE_NAME_PATTERN.fullmatch(path)["name"] for path in paths}
    stem_counts = Counter(stems.values())
    return {
        path: stem if stem and stem_counts[stem] == 1 else path
        for path, stem in stems.items()
    }


def with_status(sheets_df: DataFrame) -> DataFrame:
    """Add ``status``: ``no_name``, ``no_path``, ``repeated_name`` or, if usable, ``ok``."""
    has_name, has_path = (
        F.coalesce(name, F.lit("")) != ""
        for name in ("sample_id", "bedgraph_file_path")
    )
    sample_window = Window.partitionBy("sheet_name", "sample_id")
    first_row = F.min(F.when(has_path, F.col("sheet_row"))).over(sample_window)
    status = (
        F.when(~has_name, "no_name")
        .when(~has_path, "no_path")
        .when(F.col("sheet_row") > first_row, "repeated_name")
        .otherwise("ok")
    )
    return sheets_df.withColumn("status", status)


def select_usable_rows(sheet_df: DataFrame) -> DataFrame:
    """Select ``sample_id`` and ``file_path`` from one sheet's usable rows."""
    usable_df = with_status(sheet_df).where(F.col("status") == "ok")
    return usable_df.select("sample_id", F.col("bedgraph_file_path").alias("file_path"))


def validate_sheets(sheets_df: DataFrame) -> DataFrame:
    """Validate each sheet's rows, number the usable ones and flag column name collisions."""
    is_usable = F.col("status") == "ok"
    lowercase_id = F.translate(
        "sample_id", string.ascii_uppercase, string.ascii_lowercase
    )
    running_window = Window.partitionBy("sheet_name").orderBy("sheet_row")
    name_count = F.count_if(is_usable).over(
        Window.partitionBy("sheet_name", lowercase_id)
    )
    return with_status(sheets_df).select(
        "sheet_row",
        "sheet_name",
        "sample_id",
        "status",
        F.when(is_usable, F.count_if(is_usable).over(running_window) - 1).alias(
            "sample_ord"
        ),
        (is_usable & ((name_count > 1) | lowercase_id.isin(*KEY_HEADER))).alias(
            "name_clash"
        ),
    )


@dataclass(frozen=True)
class SampleSheet:
    """A sample sheet, held on the driver because it determines which files are read.

    Attributes:
        paths: The file path of each usable sample, in sheet order. Samples may share a file.
        unusable: ``sheet_row``, ``sample_id`` and ``status`` of each rejected row.
    """

    paths: Mapping[str, str]
    unusable: tuple[dict, ...] = ()

    @classmethod
    def from_rows(cls, sheet_df: DataFrame) -> SampleSheet:
        """Build a sample sheet from a DataFrame of one sheet's rows."""
        rows = collect_bounded(with_status(sheet_df), MAX_SAMPLES, "sample sheet rows")
        rows.sort(key=lambda row: row.sheet_row)
        return cls(
            {
                row.sample_id: row.bedgraph_file_path
                for row in rows
                if row.status == "ok"
            },
            tuple(
                {
                    "sheet_row": row.sheet_row,
                    "sample_id": row.sample_id,
                    "status": row.status,
                }
                for row in rows
                if row.status != "ok"
            ),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> SampleSheet:
        """Read a sample sheet from a CSV file."""
        return cls.from_rows(read_sample_sheet(spark, path))

    def followed_by(self, other: SampleSheet) -> SampleSheet:
        """Concatenate two sheets, rejecting duplicate names from ``other`` as ``repeated_name``."""
        duplicate_names = [name for name in other.paths if name in self.paths]
        new_paths = {
            name: path for name, path in other.paths.items() if name not in self.paths
        }
        unusable = (
            {"sample_id": name, "status": "repeated_name"} for name in duplicate_names
        )
        return SampleSheet(
            {**self.paths, **new_paths}, (*self.unusable, *other.unusable, *unusable)
        )

    @property
    def samples(self) -> list[str]:
        """The usable sample names, in sheet order."""
        return list(self.paths)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the usable rows as a DataFrame of ``sample_id`` and ``file_path``."""
        return create_local_table(
            spark, self.paths.items(), "sample_id string, file_path string"
        )

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``sample_id`` by joining on ``file_path``, dropping rows from unlisted files."""
        return df.join(F.broadcast(self.table(df.sparkSession)), "file_path")
