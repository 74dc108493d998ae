"""Read a study's Parquet tables, each stored as a file or directory named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_SCHEMA
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.sources.files import escape_glob

SCHEMAS = {
    "sample_sheets": (
        "sheet_row bigint, sheet_name string, sample_id string, bedgraph_file_path string"
    ),
    "dmr_regions": f"{REGION_SCHEMA}, extra array<string>",
    "site_calls": (
        "sample_id string, chrom string, site_start bigint, site_end bigint,"
        " meth_rate double, meth_count bigint, unmeth_count bigint"
    ),
    "bedgraph_lines": "file_path string, line_no bigint, line_text string",
    "bed_lines": "line_no bigint, line_text string",
    "overlap_lines": "file_path string, layout string, line_no bigint, line_text string",
    "rate_records": f"file_path string, {REGION_SCHEMA}, meth_rate double",
    "call_feed": (
        "call_id bigint, sample_id string, chrom string, site_start bigint, site_end bigint,"
        " meth_count bigint, unmeth_count bigint, called_at timestamp_ntz, sent_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        escape_glob(f"{data_dir}/{table_name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a table as a stream of new files, up to about ``batch_bytes`` per micro-batch."""
    # File streams need a directory or a glob; the braces make even a single-file path a glob.
    pattern = f"{escape_glob(data_dir)}/{{{table_name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)


def read_sites_and_regions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the cohort's site calls and regions."""
    return read_table(spark, data_dir, "site_calls"), read_table(
        spark, data_dir, "dmr_regions"
    )


def read_sheet(spark: SparkSession, data_dir: str, sheet_name: str) -> DataFrame:
    """Read the rows of one sample sheet."""
    return read_table(spark, data_dir, "sample_sheets").where(
        F.col("sheet_name") == sheet_name
    )


def read_atlas(spark: SparkSession, data_dir: str) -> RegionMatrix:
    """Read the wide ``atlas_matrix`` table; each column after the region columns is a sample."""
    wide_df = spark.read.parquet(escape_glob(f"{data_dir}/atlas_matrix.parquet"))
    return RegionMatrix.from_wide(wide_df)
