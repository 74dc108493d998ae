"""Find tissue-specific marker regions and validate their robustness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from methylgrid.functions.intervals import REGION_COLUMNS, region_id
from methylgrid.operators.cleaning import (
    apply_cleaning_steps,
    drop_excluded_samples,
    keep_autosomes,
)
from methylgrid.operators.markers import (
    MEAN_COLUMNS,
    compute_one_vs_rest_contrasts,
    compute_contrast_from_rates,
    merge_into_blocks,
    select_markers,
    select_top_markers,
    sweep_thresholds,
    with_contrast,
)
from methylgrid.operators.ordering import add_row_numbers
from methylgrid.operators.overlap import filter_valid_sites
from methylgrid.operators.rates import (
    match_sites,
    position_rates,
    aggregate_both_modes,
    region_rates,
)
from methylgrid.operators.sample_pairs import contrast_tissue_pairs
from methylgrid.operators.validation import (
    compare_modes,
    compute_flank_profile,
    leave_one_out,
    replicate_markers,
)
from methylgrid.options import DEFAULT_RULE, MarkerRule
from methylgrid.runtime import (
    new_scratch_path,
    materialize,
    materialize_table,
    collect_sample_ids,
)
from methylgrid.sources.sinks import write_bed
from methylgrid.sources.tables import read_atlas, read_sites_and_regions, read_table

# Compare liver with non-placental adult tissues, excluding samples labelled only as a replicate.
LIVER_RULE = MarkerRule(
    target="liver",
    max_missing=0.5,
    drop_patterns=("^fetal_", "placenta", "_rep[0-9]+$"),
    threshold=0.6,
)


def cohort_markers(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Find regions that distinguish the target from other tissues, directly from site calls."""
    rates = materialize_table(region_rates(*read_sites_and_regions(spark, data_dir)))
    contrasts = compute_contrast_from_rates(rates, collect_sample_ids(rates), rule)
    return contrasts.where("is_marker").select(*REGION_COLUMNS, *MEAN_COLUMNS)


def markers_for_every_tissue(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Find one-vs-rest markers for every tissue in the cohort."""
    rates = materialize_table(region_rates(*read_sites_and_regions(spark, data_dir)))
    contrasts = compute_one_vs_rest_contrasts(rates, collect_sample_ids(rates), rule)
    return contrasts.where("is_marker").select("label", *REGION_COLUMNS, *MEAN_COLUMNS)


def site_level_markers(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Find individual positions that meet the marker rule, inside or outside listed regions."""
    sites = read_table(spark, data_dir, "site_calls")
    key_columns = ("chrom", "site_start")
    samples = collect_sample_ids(filter_valid_sites(sites))
    contrasts = compute_contrast_from_rates(
        position_rates(sites), samples, rule, key_columns
    )
    return contrasts.where("is_marker").select(*key_columns, "n_other", *MEAN_COLUMNS)


def target_contrast(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Compare the target's mean with that of all other samples in each cleaned atlas region."""
    contrasts = with_contrast(
        apply_cleaning_steps(read_atlas(spark, data_dir), rule), rule
    ).rows
    return contrasts.select(
        *REGION_COLUMNS, "n_target", "n_other", *MEAN_COLUMNS, "is_marker"
    )


def export_marker_bed(
    spark: SparkSession,
    data_dir: str,
    rule: MarkerRule = DEFAULT_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the atlas markers as BED and return each with its region ID and line position."""
    markers = select_markers(read_atlas(spark, data_dir), rule).rows
    markers_with_ids = markers.select(*REGION_COLUMNS, region_id().alias("region_id"))
    lines, _ = add_row_numbers(markers_with_ids, REGION_COLUMNS, "line_pos")
    write_bed(
        lines.select("region_id"), output_dir or new_scratch_path(spark, "markers")
    )
    return lines


def markers_with_own_options(
    spark: SparkSession,
    data_dir: str,
    rule: MarkerRule = LIVER_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Select atlas markers with a custom rule (liver by default) and write them as BED."""
    selected = select_markers(read_atlas(spark, data_dir), rule).rows
    markers = materialize(selected.select(*REGION_COLUMNS, "n_other", *MEAN_COLUMNS))
    write_bed(markers, output_dir or new_scratch_path(spark, "markers"))
    return markers


def top_markers_per_tissue(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Build a marker panel from the 25 atlas regions with the strongest contrast per tissue."""
    atlas = read_atlas(spark, data_dir)
    panel = select_top_markers(
        compute_one_vs_rest_contrasts(atlas.cells(), atlas.samples, rule)
    )
    return panel.select("label", "marker_rank", *REGION_COLUMNS, "diff")


def marker_threshold_sweep(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Count atlas markers across a range of missing-value limits and thresholds."""
    return sweep_thresholds(read_atlas(spark, data_dir), rule)


def tissue_pair_contrasts(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Count the autosomal atlas regions that distinguish each pair of tissues."""
    filtered_atlas = drop_excluded_samples(
        keep_autosomes(read_atlas(spark, data_dir)), rule
    )
    return contrast_tissue_pairs(filtered_atlas, rule)


def marker_blocks(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Merge neighbouring atlas markers with the same direction into blocks for assay design."""
    return merge_into_blocks(select_markers(read_atlas(spark, data_dir), rule).rows)


def marker_leave_one_out(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Check whether each atlas marker still meets the rule when any one sample is left out."""
    return leave_one_out(select_markers(read_atlas(spark, data_dir), rule), rule)


def marker_mode_agreement(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Compare the cohort's mean-rate and pooled-read markers, using a single scan."""
    matched = match_sites(*read_sites_and_regions(spark, data_dir))
    rates = materialize_table(aggregate_both_modes(matched))
    return compare_modes(rates, collect_sample_ids(rates), rule)


def marker_replication(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Check whether the atlas markers replicate in the cohort's site calls."""
    markers = select_markers(read_atlas(spark, data_dir), rule).rows
    return replicate_markers(markers, read_table(spark, data_dir, "site_calls"), rule)


def marker_flank_profile(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Profile each tissue's methylation in and around the atlas markers to show their extent."""
    markers = select_markers(read_atlas(spark, data_dir), rule).rows
    return compute_flank_profile(markers, read_table(spark, data_dir, "site_calls"))
