"""Aggregate the cohort's site calls by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_COLUMNS
from methylgrid.functions.rates import finite_or_null
from methylgrid.operators.matrix import build_cohort_matrix
from methylgrid.operators.overlap import overlap_join
from methylgrid.operators.rates import (
    match_sites,
    mean_rates,
    pooled_rates,
    region_rates,
    tissue_rates,
    coverage_filtered_rates,
    window_rates,
)
from methylgrid.operators.segmentation import segment_sites
from methylgrid.runtime import new_scratch_path, materialize_table, collect_sample_ids
from methylgrid.sources.lines import read_lines
from methylgrid.sources.matrix_file import write_matrix
from methylgrid.sources.records import REGION_RATES_LAYOUT, parse_lines
from methylgrid.sources.sheets import SampleSheet
from methylgrid.sources.sinks import publish_rates, write_matched_sites
from methylgrid.sources.tables import read_sheet, read_sites_and_regions, read_table


def extract_region_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join sites to regions they overlap by at least one base, and write the matches per sample."""
    sites, regions = read_sites_and_regions(spark, data_dir)
    matched = materialize_table(
        overlap_join(sites.withColumn("meth_rate", finite_or_null()), regions)
    )
    # Every input file may contain a mix of samples. Rebalancing co-locates each sample's rows
    # while still splitting skewed partitions.
    rebalanced = matched.hint("rebalance", "sample_id")
    write_matched_sites(
        rebalanced, output_dir or new_scratch_path(spark, "matched-sites")
    )
    return matched


def region_mean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's mean site rate in every region it covers."""
    return mean_rates(match_sites(*read_sites_and_regions(spark, data_dir)))


def region_pooled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's read totals and read-weighted rate in every region it covers."""
    return pooled_rates(match_sites(*read_sites_and_regions(spark, data_dir)))


def depth_filtered_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute region rates backed by at least three sites with ten or more reads each.

    This prevents low coverage from producing false markers.
    """
    return coverage_filtered_rates(*read_sites_and_regions(spark, data_dir))


def genome_window_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and pooled rates in 10 kb windows, for use when there is no region list."""
    return window_rates(read_table(spark, data_dir, "site_calls"))


def tissue_region_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and range of sample rates per tissue and region."""
    return tissue_rates(region_rates(*read_sites_and_regions(spark, data_dir)))


def cohort_wide_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide mean-rate matrix, with a named column per sample that matches any region."""
    return build_cohort_matrix(*read_sites_and_regions(spark, data_dir)).wide()


def cohort_count_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dense pooled-rate matrix of all sheet samples as text and return its cells."""
    sheet = SampleSheet.from_rows(read_sheet(spark, data_dir, "cohort"))
    sites, regions = read_sites_and_regions(spark, data_dir)
    matrix = build_cohort_matrix(sites, regions, "count", sheet.samples).materialized()
    write_matrix(matrix, output_dir or new_scratch_path(spark, "matrix"))
    return matrix.cells().select(
        "sample_id", *REGION_COLUMNS, "sample_ord", "meth_rate"
    )


def publish_region_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish per-sample rates and return the manifest with statistics from the written files."""
    rates = materialize_table(region_rates(*read_sites_and_regions(spark, data_dir)))
    manifest = publish_rates(
        rates, collect_sample_ids(rates), output_dir or new_scratch_path(spark, "rates")
    )
    published = parse_lines(
        read_lines(spark, manifest.paths.values()), REGION_RATES_LAYOUT
    )
    return (
        manifest.tag(published)
        .groupBy("sample_id", F.col("file_path").alias("bedgraph_file_path"))
        .agg(
            F.count("*").alias("n_regions"),
            F.count_if(F.col("meth_rate").isNull()).alias("n_missing"),
            F.avg("meth_rate").alias("mean_rate"),
        )
    )


def discover_candidate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sites into candidate regions with a consistent pattern across tissues."""
    return segment_sites(read_table(spark, data_dir, "site_calls"))
