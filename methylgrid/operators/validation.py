"""Validate markers with leave-one-out trials, mode comparison and replication in a new cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_COLUMNS, SITE_COLUMNS
from methylgrid.functions.labels import tissue_label
from methylgrid.functions.rates import direction, finite_or_null
from methylgrid.operators.markers import compute_contrast_from_rates
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.operators.overlap import BinnedRegions, filter_valid_sites
from methylgrid.operators.rates import match_partial_aggregates, region_rates
from methylgrid.options import DEFAULT_RULE, MarkerRule
from methylgrid.runtime import materialize, materialize_table, collect_sample_ids


def leave_one_out(markers: RegionMatrix, rule: MarkerRule = DEFAULT_RULE) -> DataFrame:
    """Count the leave-one-out trials in which each marker still exceeds the threshold.

    Each trial omits one non-null value. Its mean is derived from the full mean and the omitted
    value, so the cost is linear in the number of samples.
    """

    def compute_trial_diffs(
        group: str, samples: Sequence[str], opposite_mean_col: str
    ) -> Column:
        n = F.col(f"n_{group}")
        mean = F.col(f"{group}_mean")
        return F.transform(
            markers.values_of(samples),
            lambda omitted: F.abs(
                F.try_divide(n * mean - omitted, n - 1) - F.col(opposite_mean_col)
            ),
        )

    differences = F.concat(
        compute_trial_diffs("target", rule.targets(markers.samples), "other_mean"),
        compute_trial_diffs("other", rule.others(markers.samples), "target_mean"),
    )
    return markers.rows.withColumn("trials", differences).select(
        *REGION_COLUMNS,
        F.size("trials").cast("bigint").alias("n_trials"),
        F.size(F.filter("trials", rule.exceeds)).cast("bigint").alias("n_held"),
        F.array_min("trials").alias("min_abs_diff"),
    )


def compare_modes(
    rates: DataFrame, samples: Sequence[str], rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Return regions that are markers by ``mean_rate`` or ``pooled_rate``, with both contrasts."""
    rates_by_mode = rates.selectExpr(
        "sample_id",
        *REGION_COLUMNS,
        "stack(2, 'rate', mean_rate, 'count', pooled_rate) AS (mode, meth_rate)",
    )

    def value_for_mode(mode: str, col_name: str) -> Column:
        return F.max(F.when(F.col("mode") == mode, F.col(col_name)))

    return (
        compute_contrast_from_rates(
            rates_by_mode, samples, rule, keys=[*REGION_COLUMNS, "mode"]
        )
        .groupBy(*REGION_COLUMNS)
        .agg(
            value_for_mode("rate", "diff").alias("rate_diff"),
            value_for_mode("count", "diff").alias("count_diff"),
            value_for_mode("rate", "is_marker").alias("in_rate"),
            value_for_mode("count", "is_marker").alias("in_count"),
        )
        .where("in_rate OR in_count")
    )


def replicate_markers(
    markers: DataFrame, sites: DataFrame, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Check whether each marker replicates in another cohort's sites.

    A marker replicates if the cohort's ``diff`` has the same sign and exceeds the rule's threshold.
    """
    atlas_markers = materialize(
        markers.select(*REGION_COLUMNS, F.col("diff").alias("atlas_diff"))
    )
    rates = materialize_table(region_rates(sites, atlas_markers))
    cohort_contrast = compute_contrast_from_rates(
        rates, collect_sample_ids(rates), rule
    )
    return atlas_markers.join(cohort_contrast, list(REGION_COLUMNS), "left").select(
        *REGION_COLUMNS,
        "atlas_diff",
        F.coalesce("n_target", F.lit(0)).alias("n_target"),
        F.coalesce("n_other", F.lit(0)).alias("n_other"),
        F.col("diff").alias("cohort_diff"),
        rule.exceeds(F.col("diff") * F.signum("atlas_diff")).alias("replicated"),
    )


def compute_flank_profile(
    markers: DataFrame, sites: DataFrame, band_width: int = 100, n_bands: int = 10
) -> DataFrame:
    """Compute mean site rates per tissue inside markers (band 0) and in their flanking bands."""
    flank_width = band_width * n_bands
    padded_regions = markers.select(
        "chrom",
        F.greatest(F.least(*REGION_COLUMNS[1:]) - flank_width, F.lit(0)).alias(
            "region_start"
        ),
        (F.greatest(*REGION_COLUMNS[1:]) + flank_width).alias("region_end"),
        F.col("region_start").alias("marker_start"),
        F.col("region_end").alias("marker_end"),
        direction(F.col("diff")).alias("direction"),
    )
    positions = (
        filter_valid_sites(sites)
        .where(finite_or_null().isNotNull())
        .withColumn("site_end", F.try_add("site_start", F.lit(1)))
        .select("sample_id", *SITE_COLUMNS, "meth_rate")
    )
    distance_before = F.col("marker_start") - F.col("site_start")
    distance_after = F.col("site_start") - F.col("marker_end")
    band = (
        F.when(distance_before > 0, -F.ceil(distance_before / band_width))
        .when(distance_after >= 0, 1 + F.floor(distance_after / band_width))
        .otherwise(0)
    )
    per_sample = (
        match_partial_aggregates(positions, BinnedRegions(materialize(padded_regions)))
        .groupBy("sample_id", "direction", band.alias("band"))
        .agg(F.sum("n_rates").alias("n_pairs"), F.sum("rate_sum").alias("rate_sum"))
        .where(F.abs("band") <= n_bands)
    )
    return per_sample.groupBy(
        tissue_label().alias("label"),
        "direction",
        F.col("band").cast("int").alias("band"),
    ).agg(
        F.sum("n_pairs").alias("n_pairs"),
        (F.sum("rate_sum") / F.sum("n_pairs")).alias("mean_rate"),
    )
