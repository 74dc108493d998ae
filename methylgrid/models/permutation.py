"""Permutation test of each region's contrast between the target tissue and the other tissues."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from methylgrid.functions.intervals import REGION_COLUMNS, REGION_SCHEMA
from methylgrid.operators.markers import with_contrast
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.operators.vectors import iter_row_blocks, to_matrix
from methylgrid.options import DEFAULT_RULE, THRESHOLD_MARGIN, MarkerRule


def permutation_test(
    matrix: RegionMatrix,
    rule: MarkerRule = DEFAULT_RULE,
    n_permutations: int = 2500,
    seed: int = 0,
) -> DataFrame:
    """Return each region's ``abs_diff`` and its permutation ``p_value``.

    The p-value is the fraction of label permutations with a difference at least as extreme as the
    observed one. Its standard error is at most 0.01 with the default ``n_permutations``. Regions
    with the same group sizes use the same permutations, which reduces the test to a matrix product
    and makes the result independent of partitioning.
    """

    def add_p_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_sizes = np.column_stack([batch["n_target"], batch["n_other"]])
            thresholds = batch["abs_diff"].to_numpy() - THRESHOLD_MARGIN
            # Count the observed labelling as one permutation, so the p-value is never 0.
            n_extreme = np.ones(len(batch))
            for n_target, n_other in np.unique(group_sizes, axis=0):
                rows = np.flatnonzero((group_sizes == (n_target, n_other)).all(axis=1))
                values = to_matrix(batch["values"].take(rows))
                for contrasts in _generate_permuted_contrasts(
                    n_target, n_other, n_permutations, seed
                ):
                    for block in iter_row_blocks(len(rows), len(contrasts)):
                        is_extreme = (
                            np.abs(values[block] @ contrasts.T)
                            >= thresholds[rows[block], None]
                        )
                        n_extreme[rows[block]] += np.count_nonzero(is_extreme, axis=1)
            p_values = pa.array(n_extreme / (n_permutations + 1))
            yield batch.select([*REGION_COLUMNS, "abs_diff"]).append_column(
                "p_value", p_values
            )

    observed_values = matrix.values_of(rule.kept(matrix.samples)).alias("values")
    return (
        with_contrast(matrix, rule)
        .rows.where("n_target > 0 AND n_other > 0")
        .select(*REGION_COLUMNS, "abs_diff", "n_target", "n_other", observed_values)
        .mapInArrow(add_p_values, f"{REGION_SCHEMA}, abs_diff double, p_value double")
    )


def _generate_permuted_contrasts(
    n_target: int, n_other: int, n_permutations: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield batches of randomly permuted contrast vectors.

    Each vector's dot product with a region's values is the difference of means for one permutation.
    """
    weights = np.repeat([1 / n_target, -1 / n_other], [n_target, n_other])
    rng = np.random.default_rng([seed, n_target, n_other])
    for block in iter_row_blocks(n_permutations, len(weights)):
        yield rng.permuted(np.tile(weights, (block.stop - block.start, 1)), axis=1)
