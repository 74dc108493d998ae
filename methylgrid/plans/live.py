"""Run the streaming jobs over all available input and return their persisted results.

When rerun with the same ``output_dir``, a job resumes and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from methylgrid.operators.markers import select_markers
from methylgrid.runtime import new_scratch_path
from methylgrid.sources.sheets import SampleSheet
from methylgrid.sources.tables import read_atlas, read_sheet, read_table, stream_table
from methylgrid.streaming.calls import (
    start_depth_reached,
    start_hourly_yield,
    start_ingestion,
    start_marker_scores,
    start_region_rates,
)
from methylgrid.streaming.files import start_file_rates, start_marker_set


def stream_call_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest calls and return each one's route: accepted, invalid, untimed or late."""
    calls = stream_table(spark, data_dir, "call_feed")
    ingested = start_ingestion(
        calls, output_dir or new_scratch_path(spark, "intake")
    ).finish()
    return ingested.select("call_id", "sample_id", "route", "delay_seconds")


def stream_region_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update pooled rates per sample and region during sequencing."""
    calls = stream_table(spark, data_dir, "call_feed")
    regions = read_table(spark, data_dir, "dmr_regions")
    return start_region_rates(
        calls, regions, output_dir or new_scratch_path(spark, "rates")
    ).finish()


def stream_hourly_yield(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each sample's reads and overall methylation per hour of instrument time."""
    calls = stream_table(spark, data_dir, "call_feed")
    return start_hourly_yield(
        calls, output_dir or new_scratch_path(spark, "yield")
    ).finish()


def stream_depth_reached(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report when each sample first reaches 30 reads in a region, so sequencing can stop early."""
    calls = stream_table(spark, data_dir, "call_feed")
    regions = read_table(spark, data_dir, "dmr_regions")
    return start_depth_reached(
        calls, regions, output_dir or new_scratch_path(spark, "depth")
    ).finish()


def stream_marker_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score how placenta-like each sample's reads are at the atlas markers, per day."""
    calls = stream_table(spark, data_dir, "call_feed")
    markers = select_markers(read_atlas(spark, data_dir)).rows
    job = start_marker_scores(
        calls, markers, output_dir or new_scratch_path(spark, "scores")
    )
    return job.finish().withColumnRenamed("target_like_reads", "placenta_like_reads")


def stream_site_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each input file's mean region rates as its lines arrive."""
    lines = stream_table(spark, data_dir, "bedgraph_lines")
    regions = read_table(spark, data_dir, "dmr_regions")
    return start_file_rates(
        lines, regions, output_dir or new_scratch_path(spark, "rates")
    ).finish()


def stream_marker_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the placenta markers as rate records arrive for completed samples."""
    records = stream_table(spark, data_dir, "rate_records")
    manifest = SampleSheet.from_rows(read_sheet(spark, data_dir, "rates"))
    output_path = output_dir or new_scratch_path(spark, "marker-set")
    return start_marker_set(records, manifest, output_path).finish()
