"""Clean a matrix: keep autosomes, filter on target tissue coverage and drop excluded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_COLUMNS, is_autosome
from methylgrid.functions.labels import sort_by_tissue
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.options import DEFAULT_RULE, MarkerRule


def keep_autosomes(matrix: RegionMatrix) -> RegionMatrix:
    """Keep only regions on ``chr1`` to ``chr22``, whose rates do not depend on the donor's sex."""
    return matrix.where(is_autosome())


def has_target_coverage(matrix: RegionMatrix, rule: MarkerRule) -> Column:
    """Return a predicate that is true for rows where enough target samples have a value."""
    targets = rule.targets(matrix.samples)
    return rule.is_covered(F.size(matrix.values_of(targets)), len(targets))


def filter_missing(
    matrix: RegionMatrix, rule: MarkerRule = DEFAULT_RULE
) -> RegionMatrix:
    """Keep regions with sufficient target coverage, or none if there are no target samples."""
    return matrix.where(has_target_coverage(matrix, rule))


def drop_excluded_samples(
    matrix: RegionMatrix, rule: MarkerRule = DEFAULT_RULE
) -> RegionMatrix:
    """Drop samples whose label matches a drop pattern, and sort the rest by tissue."""
    return matrix.select_samples(sort_by_tissue(rule.kept(matrix.samples)))


def apply_cleaning_steps(
    matrix: RegionMatrix, rule: MarkerRule = DEFAULT_RULE
) -> RegionMatrix:
    """Apply all cleaning steps. Coverage is evaluated before any samples are dropped."""
    return drop_excluded_samples(filter_missing(keep_autosomes(matrix), rule), rule)


def prepare_matrix(
    matrix: RegionMatrix, rule: MarkerRule = DEFAULT_RULE
) -> RegionMatrix:
    """Run :func:`apply_cleaning_steps` and raise a descriptive error if the result is empty."""
    cleaned = apply_cleaning_steps(matrix, rule)
    require_non_empty(matrix.samples, rule, has_regions=not cleaned.rows.isEmpty())
    return cleaned


def require_non_empty(
    samples: tuple[str, ...], rule: MarkerRule, *, has_regions: bool
) -> None:
    """Raise ``ValueError`` with the likely cause if cleaning leaves no samples or no regions."""
    if not rule.targets(samples):
        cause = f"no sample has the target label {rule.target!r}"
    elif not rule.kept(samples):
        cause = f"the patterns {list(rule.drop_patterns)} drop every sample"
    elif not has_regions:
        cause = (
            f"no region on chr1-chr22 is missing in at most {rule.max_missing:.0%}"
            f" of the {rule.target!r} samples"
        )
    else:
        return
    raise ValueError(f"Nothing is left after cleaning: {cause}.")


def missing_fractions(
    matrix: RegionMatrix, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Count each region's missing target values and flag whether it passes the coverage check."""
    targets = rule.targets(matrix.samples)
    n_target = F.lit(len(targets)).cast("bigint")
    n_present = F.col("n_present")
    counts = matrix.rows.withColumn("n_present", F.size(matrix.values_of(targets)))
    return counts.select(
        *REGION_COLUMNS,
        n_target.alias("n_target"),
        (n_target - n_present).alias("n_missing"),
        F.try_divide(n_target - n_present, n_target).alias("missing_fraction"),
        rule.is_covered(n_present, n_target).alias("passes"),
    )
