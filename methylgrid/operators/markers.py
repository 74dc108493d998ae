"""Marker selection: find regions that are differentially methylated in a target tissue.

Non-target samples are pooled with equal weight per sample, regardless of tissue. Missing values
are ignored, and a region with no values in either the target or non-target group is never a marker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from methylgrid.functions.arrays import array_mean, literal_array
from methylgrid.functions.intervals import REGION_COLUMNS, is_autosome
from methylgrid.functions.labels import label_of, group_samples_by_tissue
from methylgrid.functions.rates import direction
from methylgrid.operators.cleaning import (
    apply_cleaning_steps,
    has_target_coverage,
    keep_autosomes,
)
from methylgrid.operators.matrix import RegionMatrix, with_sample_columns
from methylgrid.operators.ordering import SlicedWindow
from methylgrid.options import DEFAULT_RULE, MarkerRule

MEAN_COLUMNS = ("target_mean", "other_mean", "abs_diff")


def with_contrast(
    matrix: RegionMatrix, rule: MarkerRule = DEFAULT_RULE
) -> RegionMatrix:
    """Add target-vs-other statistics to each region, using the samples that ``rule`` keeps.

    Adds ``n_target``, ``n_other``, ``target_mean``, ``other_mean``, their signed ``diff``,
    ``abs_diff`` and ``is_marker``. The ``is_marker`` flag does not check coverage.
    """
    kept_samples = rule.kept(matrix.samples)
    group_values = {
        "_target": matrix.values_of(rule.targets(kept_samples)),
        "_other": matrix.values_of(rule.others(kept_samples)),
    }
    # The generator blocks predicate pushdown, which would recompute both arrays in every filter.
    groups_struct = F.struct(
        *(values.alias(name) for name, values in group_values.items())
    )
    means_df = matrix.rows.select("*", F.inline(F.array(groups_struct))).withColumns(
        {
            "n_target": F.size("_target").cast("bigint"),
            "n_other": F.size("_other").cast("bigint"),
            "target_mean": array_mean("_target"),
            "other_mean": array_mean("_other"),
        }
    )
    return RegionMatrix(
        with_marker_columns(means_df.drop(*group_values), rule), matrix.samples
    )


def with_marker_columns(means_df: DataFrame, rule: MarkerRule) -> DataFrame:
    """Derive ``diff``, ``abs_diff`` and ``is_marker`` from ``target_mean`` and ``other_mean``."""
    diff = F.col("target_mean") - F.col("other_mean")
    return means_df.withColumns(
        {"diff": diff, "abs_diff": F.abs(diff), "is_marker": rule.exceeds(F.abs(diff))}
    )


def select_markers(
    matrix: RegionMatrix, rule: MarkerRule = DEFAULT_RULE
) -> RegionMatrix:
    """Clean the matrix and return its marker regions with the :func:`with_contrast` columns."""
    return with_contrast(apply_cleaning_steps(matrix, rule), rule).where("is_marker")


def compute_contrast_from_rates(
    rates: DataFrame,
    samples: Sequence[str],
    rule: MarkerRule = DEFAULT_RULE,
    keys: Sequence[str] = REGION_COLUMNS,
) -> DataFrame:
    """Compute the contrast on autosomes directly from sparse rates, without building a matrix.

    ``samples`` must list the whole cohort, so that a sample without a row counts as missing.
    Unlike in :func:`with_contrast`, ``is_marker`` also requires coverage of the target tissue.
    """
    labelled_df = with_sample_columns(rates.where(is_autosome()), rule.kept(samples))
    means_df = aggregate_target_and_other(labelled_df, keys, rule)
    return with_coverage_checked_markers(means_df, len(rule.targets(samples)), rule)


def aggregate_target_and_other(
    labelled_df: DataFrame, keys: Sequence[str], rule: MarkerRule
) -> DataFrame:
    """Compute the count and mean of rates per key, for the target ``label`` and for the rest."""
    is_target = F.col("label") == rule.target
    target_rate = F.when(is_target, F.col("meth_rate"))
    other_rate = F.when(~is_target, F.col("meth_rate"))
    return labelled_df.groupBy(*keys).agg(
        F.count(target_rate).alias("n_target"),
        F.count(other_rate).alias("n_other"),
        F.avg(target_rate).alias("target_mean"),
        F.avg(other_rate).alias("other_mean"),
    )


def with_coverage_checked_markers(
    means_df: DataFrame, n_targets: int, rule: MarkerRule
) -> DataFrame:
    """Apply :func:`with_marker_columns`, also requiring coverage of the ``n_targets`` samples."""
    is_covered = rule.is_covered(F.col("n_target"), n_targets)
    return with_marker_columns(means_df, rule).withColumn(
        "is_marker", F.col("is_marker") & is_covered
    )


def compute_one_vs_rest_contrasts(
    rates: DataFrame, samples: Sequence[str], rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Compute a one-vs-rest contrast for each kept ``label`` in the autosomal regions it covers.

    Non-target sums are the region total minus the label's own, so one pass handles all tissues.
    """
    kept_samples = rule.kept(samples)
    samples_by_tissue = group_samples_by_tissue(kept_samples)
    tissue_sizes = literal_array(
        (len(samples_by_tissue[label_of(sample)]) for sample in kept_samples), "int"
    )
    non_null_df = rates.where(is_autosome() & F.col("meth_rate").isNotNull())
    sums_df = (
        with_sample_columns(
            non_null_df.select("sample_id", *REGION_COLUMNS, "meth_rate"), kept_samples
        )
        .groupBy(*REGION_COLUMNS, "label")
        .agg(
            F.max(tissue_sizes[F.col("sample_ord")]).alias("n_samples"),
            F.count("*").alias("n_target"),
            F.sum("meth_rate").alias("target_sum"),
        )
    )
    region_window = Window.partitionBy(*REGION_COLUMNS)
    other_sum, n_other = (
        F.sum(name).over(region_window) - F.col(name)
        for name in ("target_sum", "n_target")
    )
    means_df = sums_df.withColumns(
        {
            "target_mean": F.col("target_sum") / F.col("n_target"),
            "other_mean": F.try_divide(other_sum, n_other),
        }
    )
    is_covered = rule.is_covered(F.col("n_target"), F.col("n_samples"))
    return with_marker_columns(
        means_df.where(is_covered & F.col("other_mean").isNotNull()), rule
    )


def select_top_markers(contrasts: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the ``top_n`` largest contrasts per label, with their ``marker_rank``.

    Ties are broken by region order. Spark applies the rank limit in every task before the shuffle,
    so few rows reach the window.
    """
    rank_window = Window.partitionBy("label").orderBy(
        F.round("abs_diff", 9).desc(), *REGION_COLUMNS
    )
    ranked_df = contrasts.withColumn("marker_rank", F.row_number().over(rank_window))
    return ranked_df.where(F.col("marker_rank") <= top_n)


def compute_filter_funnel(
    matrix: RegionMatrix, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Count the samples and regions left after each cleaning and selection step, in one pass."""
    is_covered = is_autosome() & has_target_coverage(matrix, rule)
    n_total = len(matrix.samples)
    n_kept = len(rule.kept(matrix.samples))
    stages = [
        ("input", n_total, F.lit(True)),
        ("autosomes", n_total, is_autosome()),
        ("missing", n_total, is_covered),
        ("labels", n_kept, is_covered),
        ("markers", n_kept, is_covered & F.col("is_marker")),
    ]
    stage_counts = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.lit(n_samples).cast("bigint").alias("n_samples"),
            F.count_if(condition).alias("n_regions"),
        )
        for stage_no, (stage, n_samples, condition) in enumerate(stages)
    ]
    counts_df = with_contrast(matrix, rule).rows.agg(
        F.array(*stage_counts).alias("stages")
    )
    return counts_df.select(F.inline("stages"))


def find_removed_regions(
    matrix: RegionMatrix, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Return non-marker regions with the :func:`compute_filter_funnel` ``stage`` that drops each."""
    stage = (
        F.when(~is_autosome(), "autosomes")
        .when(~has_target_coverage(matrix, rule), "missing")
        .when(~F.col("is_marker"), "markers")
    )
    return (
        with_contrast(matrix, rule)
        .rows.select(*REGION_COLUMNS, stage.alias("stage"))
        .dropna()
    )


def sweep_thresholds(
    matrix: RegionMatrix,
    rule: MarkerRule = DEFAULT_RULE,
    missing_percents: Sequence[int] = (0, 10, 20, 50),
    threshold_percents: Sequence[int] = (50, 60, 70, 80, 90),
) -> DataFrame:
    """Count markers for every combination of missing-value limit and threshold, in one pass."""
    coverage_checks = [
        has_target_coverage(matrix, replace(rule, max_missing=percent / 100))
        for percent in missing_percents
    ]
    threshold_checks = [
        replace(rule, threshold=percent / 100).exceeds(F.col("abs_diff"))
        for percent in threshold_percents
    ]
    flags_df = with_contrast(keep_autosomes(matrix), rule).rows.select(
        F.array(*coverage_checks).alias("passes"),
        F.array(*threshold_checks).alias("exceeds"),
        "diff",
    )
    counts_sql = ", ".join(
        f"struct({missing:d} AS max_missing_pct, {threshold:d} AS threshold_pct,"
        f" count_if(passes[{i}]) AS n_regions,"
        f" count_if(passes[{i}] AND exceeds[{j}]) AS n_markers,"
        f" count_if(passes[{i}] AND exceeds[{j}] AND diff > 0) AS n_higher)"
        for i, missing in enumerate(missing_percents)
        for j, threshold in enumerate(threshold_percents)
    )
    return flags_df.agg(F.expr(f"array({counts_sql})").alias("settings")).select(
        F.inline("settings")
    )


def merge_into_blocks(markers: DataFrame, max_gap: int = 1000) -> DataFrame:
    """Merge same-direction markers into blocks, allowing gaps of up to ``max_gap`` bases."""
    keys = ("chrom", "direction")
    start = F.col("region_start")
    is_block_start = F.coalesce(start - F.col("reach") > max_gap, F.lit(True))
    direction_df = markers.select(
        *REGION_COLUMNS, "abs_diff", direction(F.col("diff")).alias("direction")
    )
    windowed_df = (
        SlicedWindow.over(direction_df, keys, ("region_start", "region_end"))
        .max_before(reach=F.col("region_end"))
        .max_before(opened_at=F.when(is_block_start, start))
        .rows
    )
    block_start = F.when(is_block_start, start).otherwise(F.col("opened_at"))
    return windowed_df.groupBy(*keys, block_start.alias("block_start")).agg(
        F.max("region_end").alias("block_end"),
        F.count("*").alias("n_markers"),
        F.max("abs_diff").alias("max_abs_diff"),
    )
