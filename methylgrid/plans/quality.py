"""Data quality checks to run on the cohort's samples and region list before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from methylgrid.operators.quality import (
    summarize_chromosome_names,
    find_overlapping_regions,
    compute_region_coverage,
    find_duplicate_sites,
    compute_sample_coverage,
)
from methylgrid.operators.rates import position_rates, region_rates
from methylgrid.operators.sample_pairs import (
    correlate_samples,
    collect_samples_and_cardinality,
    find_nearest_samples,
)
from methylgrid.operators.sketches import (
    estimate_distinct_positions,
    estimate_rate_quantiles,
    estimate_position_overlap,
)
from methylgrid.runtime import estimate_num_partitions, materialize_table
from methylgrid.sources.tables import read_sites_and_regions, read_table


def sample_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid rows, coverage and rate scale to catch failed or percent-scaled samples."""
    return compute_sample_coverage(*read_sites_and_regions(spark, data_dir))


def region_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cohort's coverage of each listed region, including uncovered regions."""
    return compute_region_coverage(*read_sites_and_regions(spark, data_dir))


def chromosome_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites per chromosome name, showing those that a naming mismatch would drop."""
    return summarize_chromosome_names(*read_sites_and_regions(spark, data_dir))


def repeated_site_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sites within each sample, since every duplicate counts toward a rate."""
    return find_duplicate_sites(read_table(spark, data_dir, "site_calls"))


def overlapping_region_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping listed regions, whose shared sites cause near-duplicate heatmap columns."""
    return find_overlapping_regions(read_table(spark, data_dir, "dmr_regions"))


def sample_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every pair of samples over the positions measured in both."""
    sites = read_table(spark, data_dir, "site_calls")
    key_columns = ("chrom", "site_start")
    samples, n_positions = collect_samples_and_cardinality(sites, key_columns)
    n_partitions = estimate_num_partitions(sites)
    rates = position_rates(sites, n_partitions)
    return correlate_samples(
        rates, key_columns, samples, n_positions, n_partitions=n_partitions
    )


def sample_swap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sample's nearest neighbour, flagging matches to a different tissue."""
    rates = region_rates(*read_sites_and_regions(spark, data_dir))
    return find_nearest_samples(materialize_table(rates))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each sample's site rates to detect scale or conversion issues."""
    return estimate_rate_quantiles(read_table(spark, data_dir, "site_calls"))


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct positions covered per tissue and chromosome."""
    return estimate_distinct_positions(read_table(spark, data_dir, "site_calls"))


def approx_shared_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the position overlap of each pair of samples to detect differing assays."""
    return estimate_position_overlap(read_table(spark, data_dir, "site_calls"))
