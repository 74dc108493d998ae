"""Aggregate matched sites to one methylation rate per sample and region.

Every aggregation sums additive partial aggregates, so each task pre-aggregates its sites before
the shuffle and data skew in a sample or region adds no extra cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_COLUMNS, SITE_COLUMNS
from methylgrid.functions.labels import tissue_label
from methylgrid.functions.rates import (
    depth,
    finite_or_null,
    mean_rate,
    pooled_rate,
    total,
)
from methylgrid.operators.overlap import (
    BinnedRegions,
    distinct_regions,
    first_base,
    last_base,
    filter_valid_sites,
)
from methylgrid.options import validate_mode
from methylgrid.runtime import estimate_num_partitions

_ADDITIVE_COLUMNS = ("n_sites", "n_rates", "rate_sum", "meth_count", "unmeth_count")


def to_partial_aggregates(sites: DataFrame) -> DataFrame:
    """Add an additive ``n_sites`` and replace ``meth_rate`` with ``n_rates`` and ``rate_sum``."""
    metrics = {"n_sites": F.lit(1)}
    if "meth_rate" in sites.columns:
        metrics |= {
            "n_rates": finite_or_null().isNotNull().cast("int"),
            "rate_sum": finite_or_null(),
        }
    return sites.withColumns(metrics).drop("meth_rate")


def match_partial_aggregates(sites: DataFrame, regions: BinnedRegions) -> DataFrame:
    """Join the sites' partial aggregates to the regions they overlap.

    If many regions overlap each other, rows are first aggregated by sample and site. A site that
    is duplicated millions of times is then joined to those regions only once.
    """
    partials = to_partial_aggregates(sites)
    if regions.is_crowded:
        sums = (
            F.sum(name).alias(name)
            for name in _ADDITIVE_COLUMNS
            if name in partials.columns
        )
        partials = partials.groupBy("sample_id", *SITE_COLUMNS).agg(*sums)
    return regions.join(partials)


def match_sites(sites: DataFrame, regions: DataFrame) -> DataFrame:
    """Deduplicate and bin the regions, then apply :func:`match_partial_aggregates`."""
    return match_partial_aggregates(sites, BinnedRegions(distinct_regions(regions)))


def mean_rates(matched: DataFrame, source_col: str = "sample_id") -> DataFrame:
    """Compute ``n_sites`` and the unweighted mean ``meth_rate`` per source and region."""
    return matched.groupBy(source_col, *REGION_COLUMNS).agg(
        F.sum("n_sites").alias("n_sites"), mean_rate().alias("meth_rate")
    )


def pooled_rates(matched: DataFrame, source_col: str = "sample_id") -> DataFrame:
    """Compute read totals and the methylated fraction, ``meth_rate``, per source and region."""
    return matched.groupBy(source_col, *REGION_COLUMNS).agg(
        total("meth_count").alias("meth_total"),
        total("unmeth_count").alias("unmeth_total"),
        pooled_rate().alias("meth_rate"),
    )


def rate_expr_for_mode(mode: str) -> Column:
    """Return the expression that combines partial aggregates into a rate for ``mode``."""
    return mean_rate() if validate_mode(mode) == "rate" else pooled_rate()


def aggregate_matches(matched: DataFrame, mode: str = "rate") -> DataFrame:
    """Compute ``meth_rate`` per sample and covered region in the given mode."""
    return matched.groupBy("sample_id", *REGION_COLUMNS).agg(
        rate_expr_for_mode(mode).alias("meth_rate")
    )


def region_rates(sites: DataFrame, regions: DataFrame, mode: str = "rate") -> DataFrame:
    """Compute ``meth_rate`` per sample and covered region directly from site calls."""
    validate_mode(mode)
    return aggregate_matches(match_sites(sites, regions), mode)


def aggregate_both_modes(matched: DataFrame) -> DataFrame:
    """Compute ``n_sites``, ``mean_rate`` and ``pooled_rate`` per sample and region."""
    return matched.groupBy("sample_id", *REGION_COLUMNS).agg(
        F.sum("n_sites").alias("n_sites"),
        mean_rate().alias("mean_rate"),
        pooled_rate().alias("pooled_rate"),
    )


def coverage_filtered_rates(
    sites: DataFrame, regions: DataFrame, min_depth: int = 10, min_sites: int = 3
) -> DataFrame:
    """Compute mean rates per sample and region from sites with at least ``min_depth`` reads.

    Groups with fewer than ``min_sites`` such sites are dropped.
    """
    covered_sites = sites.where(finite_or_null().isNotNull() & (depth() >= min_depth))
    return (
        match_sites(covered_sites, regions)
        .groupBy("sample_id", *REGION_COLUMNS)
        .agg(
            F.sum("n_sites").alias("n_sites"),
            (F.sum(depth()) / F.sum("n_sites")).alias("mean_depth"),
            mean_rate().alias("meth_rate"),
        )
        .where(F.col("n_sites") >= min_sites)
    )


def window_rates(sites: DataFrame, width: int = 10_000) -> DataFrame:
    """Compute mean and pooled rates over fixed-width genomic windows.

    Windows are derived from the site coordinates, so no join is needed.
    """
    first_window, last_window = (
        F.call_function("div", base_fn("site_start", "site_end"), F.lit(width))
        for base_fn in (first_base, last_base)
    )
    window_idx = F.col("window_no")
    matched = (
        filter_valid_sites(sites)
        .withColumn("window_no", F.explode(F.sequence(first_window, last_window)))
        .withColumns(
            {"region_start": window_idx * width, "region_end": (window_idx + 1) * width}
        )
    )
    return aggregate_both_modes(to_partial_aggregates(matched))


def position_rates(sites: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Compute the mean finite rate per sample and measured position (``chrom``, ``site_start``).

    The grouping key is nearly unique, so map-side aggregation would only waste memory. Rows are
    instead repartitioned into bounded-size partitions that co-locate all samples of a position.
    """
    return (
        filter_valid_sites(sites)
        .where(finite_or_null().isNotNull())
        .repartition(
            n_partitions or estimate_num_partitions(sites), "chrom", "site_start"
        )
        .groupBy("sample_id", "chrom", "site_start")
        .agg(F.avg("meth_rate").alias("meth_rate"))
    )


def tissue_rates(rates: DataFrame) -> DataFrame:
    """Compute the mean, min and max rate across each tissue's replicate samples per region."""
    return (
        rates.where(F.col("meth_rate").isNotNull())
        .groupBy(tissue_label().alias("label"), *REGION_COLUMNS)
        .agg(
            F.count("*").alias("n_samples"),
            F.avg("meth_rate").alias("mean_rate"),
            F.min("meth_rate").alias("min_rate"),
            F.max("meth_rate").alias("max_rate"),
        )
    )
