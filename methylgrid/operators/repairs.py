"""Normalize and recover records that exact matching would drop or misinterpret."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_COLUMNS, SITE_COLUMNS, is_valid
from methylgrid.functions.rates import finite_or_null
from methylgrid.operators.overlap import (
    distinct_regions,
    overlap_join,
    filter_valid_sites,
)
from methylgrid.runtime import (
    MAX_SAMPLES,
    collect_bounded,
    estimate_num_partitions,
    create_local_table,
)

_COUNT_COLUMNS = ("meth_count", "unmeth_count")
# Sites in a bin of this many bases share a partition, because neighbouring rows compress well.
_POSITION_BIN_WIDTH = 1 << 14
_SAMPLE_STATS_SCHEMA = "sample_id string, n_rows bigint, set_aside bigint, renamed bigint, in_percent boolean"


def compute_sample_stats(sites: DataFrame) -> DataFrame:
    """Compute per-sample data quality statistics.

    The result has the row count (``n_rows``), the invalid rows (``set_aside``), the rows whose
    chromosome name needs normalizing (``renamed``) and whether rates are ``in_percent``.

    This scans the sites once. Pass the result as ``sample_stats`` to later steps to avoid a rescan.
    """
    stats_rows = collect_bounded(_aggregate_sample_stats(sites), MAX_SAMPLES, "samples")
    return create_local_table(sites.sparkSession, stats_rows, _SAMPLE_STATS_SCHEMA)


def count_profiled_rows(sample_stats: DataFrame) -> int:
    """Return the total number of rows scanned by :func:`compute_sample_stats`."""
    return sum(sample.n_rows for sample in sample_stats.collect())


def detect_percent_scales(
    sites: DataFrame, sample_stats: DataFrame | None = None
) -> dict[str, bool]:
    """Map each sample to whether it is in percent, i.e. has a rate above 1 at a valid site."""
    sample_stats = (
        _aggregate_sample_stats(sites) if sample_stats is None else sample_stats
    )
    return dict(
        collect_bounded(
            sample_stats.select("sample_id", "in_percent"), MAX_SAMPLES, "samples"
        )
    )


def rescale_to_fractions(sites: DataFrame, in_percent: dict[str, bool]) -> DataFrame:
    """Convert rates to the 0-1 scale, set non-finite ones to null and add a ``rescaled`` flag."""
    schema = "sample_id string, rescaled boolean"
    scales = create_local_table(sites.sparkSession, in_percent.items(), schema)
    rate = F.when(F.col("rescaled"), finite_or_null() / 100).otherwise(finite_or_null())
    return sites.join(F.broadcast(scales), "sample_id").withColumn("meth_rate", rate)


def harmonise_sites(
    sites: DataFrame, sample_stats: DataFrame | None = None
) -> DataFrame:
    """Normalize chromosome names and rate scales, returning one row per sample and valid site.

    Negative counts are set to null and exact duplicates are then removed. The remaining rows for a
    site are merged by summing counts and averaging rates. ``n_rows`` counts the site's input rows,
    including duplicates.
    """
    sample_stats = compute_sample_stats(sites) if sample_stats is None else sample_stats
    n_partitions = estimate_num_partitions(sites, count_profiled_rows(sample_stats))
    valid_counts = {
        name: F.when(F.col(name) >= 0, F.col(name)) for name in _COUNT_COLUMNS
    }
    group_keys = ["sample_id", *SITE_COLUMNS, "stretch", "rescaled"]
    # Few rows merge, so both aggregations run after a single shuffle into bounded-size partitions.
    return (
        rescale_to_fractions(
            filter_valid_sites(sites), detect_percent_scales(sites, sample_stats)
        )
        .withColumns({"chrom": _normalize_chrom(), **valid_counts})
        .withColumn("stretch", F.expr(f"site_start div {_POSITION_BIN_WIDTH}"))
        .repartition(n_partitions, "sample_id", "chrom", "stretch")
        .groupBy(*group_keys, "meth_rate", *_COUNT_COLUMNS)
        .count()
        .groupBy(*group_keys)
        .agg(
            F.avg("meth_rate").alias("meth_rate"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.sum("count").alias("n_rows"),
        )
        .select(
            "sample_id",
            *SITE_COLUMNS,
            "meth_rate",
            *_COUNT_COLUMNS,
            "n_rows",
            "rescaled",
        )
    )


def count_repairs(
    sites: DataFrame, harmonised: DataFrame, sample_stats: DataFrame | None = None
) -> DataFrame:
    """Count each sample's ``set_aside`` (invalid), ``renamed``, ``rescaled`` and ``merged`` rows."""
    sample_stats = (
        _aggregate_sample_stats(sites) if sample_stats is None else sample_stats
    )
    input_counts = sample_stats.select("sample_id", "set_aside", "renamed")
    output_counts = harmonised.groupBy("sample_id").agg(
        F.sum(F.when(F.col("rescaled"), F.col("n_rows"))).alias("rescaled"),
        F.sum(F.col("n_rows") - 1).alias("merged"),
    )
    return input_counts.join(output_counts, "sample_id", "left").fillna(0)


def filter_transferable_records(records: DataFrame) -> DataFrame:
    """Keep records with a finite rate and a valid, non-empty interval.

    The region columns are renamed to the corresponding site columns.
    """
    valid_records = records.where(
        finite_or_null().isNotNull() & is_valid(REGION_COLUMNS) & _is_non_empty_region()
    )
    return valid_records.withColumnsRenamed(
        dict(zip(REGION_COLUMNS, SITE_COLUMNS, strict=True))
    )


def match_by_reciprocal_overlap(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Join records to regions with at least 50% reciprocal overlap and add their ``jaccard`` index.

    ``records`` is the output of :func:`filter_transferable_records`.
    """
    overlap_len = F.least("site_end", "region_end") - F.greatest(
        "site_start", "region_start"
    )
    union_len = F.greatest("site_end", "region_end") - F.least(
        "site_start", "region_start"
    )
    max_len = F.expr("greatest(site_end - site_start, region_end - region_start)")
    pairs = overlap_join(
        records, distinct_regions(regions).where(_is_non_empty_region())
    )
    return pairs.where(overlap_len >= max_len - overlap_len).withColumn(
        "jaccard", overlap_len / union_len
    )


def select_best_matches(matches: DataFrame) -> DataFrame:
    """Select the record with the highest ``jaccard`` per file and region.

    Ties are broken by the lowest start, then end, then rate.
    """
    sort_key = F.struct(
        (-F.col("jaccard")).alias("misfit"), "site_start", "site_end", "meth_rate"
    )
    return (
        matches.groupBy("file_path", *REGION_COLUMNS)
        .agg(F.min(sort_key).alias("best"))
        .select(
            "file_path",
            *REGION_COLUMNS,
            F.col("best.site_start").alias("source_start"),
            F.col("best.site_end").alias("source_end"),
            (-F.col("best.misfit")).alias("jaccard"),
            "best.meth_rate",
        )
    )


def _aggregate_sample_stats(sites: DataFrame) -> DataFrame:
    return sites.groupBy("sample_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_valid(SITE_COLUMNS)).alias("set_aside"),
        F.count_if(
            is_valid(SITE_COLUMNS) & (F.col("chrom") != _normalize_chrom())
        ).alias("renamed"),
        (F.count_if(is_valid(SITE_COLUMNS) & (finite_or_null() > 1)) > 0).alias(
            "in_percent"
        ),
    )


def _normalize_chrom() -> Column:
    return F.concat(
        F.lit("chr"), F.regexp_replace(F.trim("chrom"), "^[Cc][Hh][Rr]", "")
    )


def _is_non_empty_region() -> Column:
    return F.col("region_start") < F.col("region_end")
