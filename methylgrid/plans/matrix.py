"""Reshape and clean a region-by-sample matrix, and prepare it for heatmaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from methylgrid.functions.intervals import REGION_COLUMNS, region_id
from methylgrid.operators.cleaning import (
    apply_cleaning_steps,
    missing_fractions,
    prepare_matrix,
)
from methylgrid.operators.heatmap import (
    coloured_cells,
    draw_regions,
    overview,
    summarise,
    tissue_layout,
)
from methylgrid.operators.markers import compute_filter_funnel
from methylgrid.operators.rates import match_sites
from methylgrid.options import DEFAULT_RULE, MarkerRule
from methylgrid.runtime import collect_sample_ids
from methylgrid.sources.tables import read_atlas, read_sites_and_regions


def matrix_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the atlas to one labelled row per sample and region, including missing cells."""
    cells = read_atlas(spark, data_dir).cells()
    return cells.select(
        "sample_id",
        *REGION_COLUMNS,
        region_id().alias("region_id"),
        "label",
        "meth_rate",
    )


def target_missing_fraction(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Report each atlas region's fraction of missing target samples and whether it passes."""
    return missing_fractions(read_atlas(spark, data_dir), rule)


def clean_matrix(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Return the atlas cells that remain after cleaning; raise an error if there are none."""
    cells = prepare_matrix(read_atlas(spark, data_dir), rule).cells()
    return cells.select("sample_id", *REGION_COLUMNS, "label", "meth_rate")


def filter_funnel(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Count the atlas samples and regions remaining after each cleaning and selection step."""
    return compute_filter_funnel(read_atlas(spark, data_dir), rule)


def matrix_cell_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw atlas cell to a colour, to spot missing values and wrongly scaled samples."""
    cells = coloured_cells(read_atlas(spark, data_dir))
    return cells.select("sample_id", "region_id", "is_missing", "colour")


def heatmap_tissue_layout(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Return the cohort's heatmap rows with tissue separators and label positions."""
    samples = rule.kept(
        collect_sample_ids(match_sites(*read_sites_and_regions(spark, data_dir)))
    )
    return tissue_layout(spark, samples)


def heatmap_summary(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Return the atlas heatmap's grid size and default title, with and without marker selection."""
    return summarise(apply_cleaning_steps(read_atlas(spark, data_dir), rule), rule)


def heatmap_overview(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Downsample the cleaned atlas to 256 bins in genome order for plotting."""
    return overview(apply_cleaning_steps(read_atlas(spark, data_dir), rule))


def draw_heatmap_regions(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Take a reproducible 10% random sample of each chromosome's cleaned regions for a preview."""
    return draw_regions(apply_cleaning_steps(read_atlas(spark, data_dir), rule).rows)
