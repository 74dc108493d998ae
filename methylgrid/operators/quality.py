"""Data quality checks for site calls and region lists, to catch bad input before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.functions.intervals import (
    REGION_COLUMNS,
    SITE_COLUMNS,
    is_autosome,
    is_valid,
)
from methylgrid.functions.rates import depth, finite_or_null
from methylgrid.operators.ordering import SlicedWindow
from methylgrid.operators.overlap import (
    BinnedRegions,
    distinct_regions,
    first_base,
    last_base,
    overlap_join,
    filter_valid_sites,
)
from methylgrid.operators.rates import match_sites, match_partial_aggregates
from methylgrid.runtime import broadcast_budget, materialize, materialize_table

_HASH_ENTRY_BYTES = 64


def compute_sample_coverage(sites: DataFrame, regions: DataFrame) -> DataFrame:
    """Summarize invalid rows, on-target sites, covered regions, depth and rate scale per sample."""
    is_valid_site = is_valid(SITE_COLUMNS)
    rate = F.when(is_valid_site, finite_or_null())
    read_depth = F.when(
        is_valid_site, F.col("meth_count").cast("double") + F.col("unmeth_count")
    )
    stats_df = sites.groupBy("sample_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_valid_site).alias("n_invalid"),
        F.count_if(is_valid_site & rate.isNull()).alias("n_missing_rate"),
        F.avg(read_depth).alias("mean_depth"),
        F.max(rate).alias("max_rate"),
    )
    return stats_df.join(_count_on_target(sites, regions), "sample_id", "left").select(
        "sample_id",
        "n_rows",
        "n_invalid",
        F.coalesce("n_on_target", F.lit(0)).alias("n_on_target"),
        F.coalesce("n_regions", F.lit(0)).alias("n_regions"),
        "n_missing_rate",
        "mean_depth",
        "max_rate",
        F.coalesce(F.col("max_rate") > 1, F.lit(False)).alias("above_one"),
    )


def _count_on_target(sites: DataFrame, regions: DataFrame) -> DataFrame:
    """Count matched site rows and matched regions per sample, counting each site row once.

    A site is counted only in its first matching region, where all preceding regions end before the
    site starts. This avoids the need for a site ID and a shuffle to deduplicate matches.
    """
    window = SlicedWindow.over(distinct_regions(regions), ["chrom"], REGION_COLUMNS[1:])
    running_max_df = materialize(
        window.max_before(reach=last_base(*REGION_COLUMNS[1:])).rows
    )
    is_first_match = F.coalesce(
        F.col("reach") < first_base(*SITE_COLUMNS[1:]), F.lit(True)
    )
    return (
        match_partial_aggregates(sites, BinnedRegions(running_max_df))
        .groupBy("sample_id", *REGION_COLUMNS)
        .agg(F.sum(F.when(is_first_match, F.col("n_sites"))).alias("n_sites"))
        .groupBy("sample_id")
        .agg(F.sum("n_sites").alias("n_on_target"), F.count("*").alias("n_regions"))
    )


def compute_region_coverage(sites: DataFrame, regions: DataFrame) -> DataFrame:
    """Count each distinct region's occurrences in the list, sites, positions, samples and reads."""
    occurrences_df = (
        regions.where(is_valid(REGION_COLUMNS))
        .groupBy(*REGION_COLUMNS)
        .agg(F.count("*").alias("n_listed"))
    )
    coverage_df = (
        match_sites(sites, regions)
        .groupBy(*REGION_COLUMNS)
        .agg(
            F.sum("n_sites").alias("n_sites"),
            F.count_distinct("site_start").alias("n_positions"),
            F.count_distinct("sample_id").alias("n_samples"),
            F.sum(depth()).alias("n_reads"),
        )
    )
    return occurrences_df.join(coverage_df, list(REGION_COLUMNS), "left").fillna(0)


def summarize_chromosome_names(sites: DataFrame, regions: DataFrame) -> DataFrame:
    """Count sites and regions per sample and exact chromosome name, and flag autosomes."""
    site_counts_df = (
        sites.where(F.col("chrom").isNotNull())
        .groupBy("sample_id", "chrom")
        .agg(F.count("*").alias("n_sites"))
    )
    region_counts_df = distinct_regions(regions).groupBy("chrom").count()
    return site_counts_df.join(region_counts_df, "chrom", "left").select(
        "sample_id",
        "chrom",
        "n_sites",
        F.coalesce("count", F.lit(0)).alias("n_regions"),
        is_autosome().alias("is_autosome"),
    )


def find_duplicate_sites(sites: DataFrame) -> DataFrame:
    """Find sites duplicated within a sample; ``n_versions`` above 1 means their values conflict."""
    versions_df = (
        _find_duplicate_candidates(filter_valid_sites(sites))
        .groupBy(
            "sample_id",
            *SITE_COLUMNS,
            finite_or_null().alias("meth_rate"),
            "meth_count",
            "unmeth_count",
        )
        .count()
    )
    return (
        versions_df.groupBy("sample_id", *SITE_COLUMNS)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("meth_rate").alias("min_rate"),
            F.max("meth_rate").alias("max_rate"),
        )
        .where("n_rows > 1")
    )


def _find_duplicate_candidates(sites: DataFrame) -> DataFrame:
    """Return a superset of the duplicate sites, shuffling cheap key hashes instead of full rows.

    If there are too many duplicate hashes to broadcast, all sites are returned. The downstream
    aggregation handles them regardless of skew.
    """
    key_hash = F.xxhash64("sample_id", *SITE_COLUMNS)
    duplicate_hashes_df = materialize_table(
        sites.groupBy(key_hash.alias("key")).count().where("count > 1")
    )
    if duplicate_hashes_df.count() * _HASH_ENTRY_BYTES > broadcast_budget(
        sites.sparkSession
    ):
        return sites
    return sites.join(
        F.broadcast(duplicate_hashes_df), key_hash == F.col("key"), "left_semi"
    )


def find_overlapping_regions(regions: DataFrame) -> DataFrame:
    """Find pairs of distinct overlapping regions, ``a`` before ``b``, ignoring zero-length ones."""
    non_empty_df = distinct_regions(regions).where("region_start < region_end")
    return (
        overlap_join(non_empty_df.toDF(*SITE_COLUMNS), non_empty_df)
        .toDF("chrom", "a_start", "a_end", "b_start", "b_end")
        .where("a_start < b_start OR (a_start = b_start AND a_end < b_end)")
        .selectExpr(
            "*",
            "least(a_end, b_end) - b_start AS shared_bases",
            "a_start = b_start OR b_end <= a_end AS nested",
        )
    )


def check_rate_file_alignment(
    manifest: DataFrame, records: DataFrame, regions: DataFrame
) -> DataFrame:
    """Count the distinct records matching ``regions`` per manifest ``sample_id`` and ``file_path``."""
    listed_regions_df = distinct_regions(regions).withColumn("is_listed", F.lit(True))
    counts_df = (
        records.join(listed_regions_df, list(REGION_COLUMNS), "left")
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_records"),
            F.count("is_listed").alias("n_aligned"),
            F.count(F.when(F.col("is_listed"), finite_or_null())).alias("n_values"),
        )
    )
    return (
        manifest.join(counts_df, "file_path", "left")
        .fillna(0)
        .selectExpr(
            "sample_id",
            "file_path",
            "n_records = 0 AS skipped",
            "n_records",
            "n_aligned",
            "n_records - n_aligned AS n_unlisted",
            "n_values",
        )
    )
