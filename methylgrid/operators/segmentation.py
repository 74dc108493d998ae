"""Generate candidate regions by segmenting the genome at changes in the methylation pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.functions.labels import label_of, tissue_label
from methylgrid.operators.ordering import SlicedWindow
from methylgrid.operators.overlap import filter_valid_sites
from methylgrid.operators.repairs import rescale_to_fractions, detect_percent_scales
from methylgrid.runtime import materialize


def build_tissue_patterns(
    sites: DataFrame, min_tissues: float, assumed_depth: float
) -> DataFrame:
    """Build a ``pattern`` of per-tissue rates and read depths for each position.

    Positions covered by fewer than ``min_tissues`` are dropped. Read counts are used when a call
    has them; otherwise its rate is used, which must be a fraction.
    """
    meth = F.col("meth_count").cast("double")
    unmeth = F.col("unmeth_count")
    has_reads = (meth >= 0) & (unmeth >= 0) & (meth + unmeth > 0)
    has_rate_only = meth.isNull() & unmeth.isNull() & F.col("meth_rate").between(0, 1)
    rate = F.when(has_reads, meth / (meth + unmeth)).when(
        has_rate_only, F.col("meth_rate")
    )
    reads = F.when(has_reads, meth + unmeth).otherwise(assumed_depth)
    return (
        filter_valid_sites(sites)
        .where(rate.isNotNull())
        .groupBy("chrom", "site_start", tissue_label().alias("label"))
        .agg(
            (F.sum(rate * reads) / F.sum(reads)).alias("rate"),
            F.sum(reads).alias("reads"),
        )
        .groupBy("chrom", "site_start")
        .agg(
            F.expr(
                "collect_list(struct(label, struct(rate, reads) AS level)) AS pattern"
            )
        )
        .where(F.size("pattern") >= min_tissues)
    )


def segment_sites(
    sites: DataFrame,
    max_gap: int = 300,
    min_change: float = 0.2,
    min_positions: int = 2,
    min_tissue_fraction: float = 0.5,
    assumed_depth: float = 10,
) -> DataFrame:
    """Group consecutive positions with a similar pattern across tissues into a region list.

    Only positions covered by at least ``min_tissue_fraction`` of the tissues are used. A segment
    ends when the next position is more than ``max_gap`` bases away, or when any tissue's rate
    change exceeds the sampling noise at its read depth by more than ``min_change``. Segments never
    overlap. A call without counts is weighted as ``assumed_depth`` reads, and is treated as a
    percentage if its sample has any rate above 1.

    Each segment has ``n_positions``, ``n_tissues``, the ``mean_rate`` across tissues, the
    ``lowest_label`` and ``highest_label``, and the ``spread`` between their rates, for use in
    selecting candidates.
    """
    in_percent = detect_percent_scales(sites)
    min_tissues = min_tissue_fraction * len({label_of(sample) for sample in in_percent})
    patterns = materialize(
        build_tissue_patterns(
            rescale_to_fractions(sites, in_percent), min_tissues, assumed_depth
        )
    )
    position = F.col("site_start")

    def change_above_noise(_: Column, current: Column, previous: Column) -> Column:
        # Two standard errors of the difference at a rate of 0.5, where sampling noise is greatest.
        noise = F.sqrt(1 / current["reads"] + 1 / previous["reads"])
        return F.abs(current["rate"] - previous["rate"]) - noise

    changes = F.map_zip_with(
        F.map_from_entries("pattern"),
        F.map_from_entries("previous.pattern"),
        change_above_noise,
    )
    continues_segment = (position - F.col("previous.site_start") <= max_gap) & (
        F.array_max(F.map_values(changes)) <= min_change
    )
    is_segment_start = ~F.coalesce(continues_segment, F.lit(False))
    segment_entries = (
        SlicedWindow.over(patterns, ["chrom"], ["site_start"])
        .max_before(previous=F.struct(position, "pattern"))
        .derive(opened_here=F.when(is_segment_start, position))
        .max_before(opened_at=F.col("opened_here"))
        .rows.select(
            "chrom",
            F.coalesce("opened_here", "opened_at").alias("region_start"),
            position,
            F.posexplode("pattern").alias("entry_no", "entry"),
        )
    )
    rate = F.col("entry.level.rate")
    reads = F.col("entry.level.reads")
    per_tissue = segment_entries.groupBy("chrom", "region_start", "entry.label").agg(
        F.max(position).alias("last"),
        F.count_if(F.col("entry_no") == 0).alias("n_positions"),
        (F.sum(rate * reads) / F.sum(reads)).alias("rate"),
    )
    sort_key = F.struct(F.round("rate", 9), "label")
    return (
        per_tissue.groupBy("chrom", "region_start")
        .agg(
            (F.max("last") + 1).alias("region_end"),
            F.sum("n_positions").alias("n_positions"),
            F.count("*").alias("n_tissues"),
            F.avg("rate").alias("mean_rate"),
            F.min(sort_key)["label"].alias("lowest_label"),
            F.max(sort_key)["label"].alias("highest_label"),
            (F.max("rate") - F.min("rate")).alias("spread"),
        )
        .where(F.col("n_positions") >= min_positions)
    )
