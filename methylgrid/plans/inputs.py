"""Read and validate a study's sample sheets, region lists and raw text input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_COLUMNS
from methylgrid.operators.quality import check_rate_file_alignment
from methylgrid.runtime import new_scratch_path
from methylgrid.sources.files import escape_glob
from methylgrid.sources.rate_files import distinct_records
from methylgrid.sources.records import (
    BED,
    MATCH_LAYOUTS,
    SITE_LAYOUTS,
    accepted,
    parse_lines,
    filter_rejected_lines,
)
from methylgrid.sources.sheets import validate_sheets, select_usable_rows
from methylgrid.sources.tables import read_sheet, read_table


def check_sample_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sample sheet rows are usable and which names would collide as matrix columns."""
    return validate_sheets(read_table(spark, data_dir, "sample_sheets"))


def read_bed_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse BED lines into typed regions, preserving duplicates and any extra fields verbatim."""
    return accepted(parse_lines(read_table(spark, data_dir, "bed_lines"), BED))


def read_rate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw bedGraph lines into sites with a rate, dropping malformed lines."""
    return accepted(
        parse_lines(read_table(spark, data_dir, "bedgraph_lines"), SITE_LAYOUTS["rate"])
    )


def read_count_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw six-column bedGraph lines into sites with read counts."""
    return accepted(
        parse_lines(
            read_table(spark, data_dir, "bedgraph_lines"), SITE_LAYOUTS["count"]
        )
    )


def read_matched_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines already matched to regions, in rate or count layout, into typed site values."""
    lines = read_table(spark, data_dir, "overlap_lines")
    rate_sites, count_sites = (
        accepted(parse_lines(lines.where(F.col("layout") == mode), layout))
        for mode, layout in MATCH_LAYOUTS.items()
    )
    value_columns = (
        "site_start",
        "site_end",
        "meth_rate",
        "meth_count",
        "unmeth_count",
    )
    all_sites = rate_sites.unionByName(count_sites, allowMissingColumns=True)
    return all_sites.select(
        "file_path", "line_no", "layout", *REGION_COLUMNS, *value_columns
    )


def rejected_site_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw lines that fail to parse as sites with a rate, with the rejection reason."""
    output_path = output_dir or new_scratch_path(spark, "quarantine")
    parsed = parse_lines(
        read_table(spark, data_dir, "bedgraph_lines"), SITE_LAYOUTS["rate"]
    )
    rejected = filter_rejected_lines(parsed).select(
        "file_path", "line_no", "line_text", "reason"
    )
    rejected.write.parquet(output_path)
    return spark.read.schema(rejected.schema).parquet(escape_glob(output_path))


def rate_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which manifest samples would be skipped and how rates align with the region list."""
    return check_rate_file_alignment(
        select_usable_rows(read_sheet(spark, data_dir, "rates")),
        distinct_records(read_table(spark, data_dir, "rate_records")),
        read_table(spark, data_dir, "dmr_regions"),
    )
