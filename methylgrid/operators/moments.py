"""Pairwise sums between two blocks of vectors with missing values (NaN), using matrix products.

Every row of ``x`` is compared with every row of ``y`` over the columns where both have a value.
Results hold one matrix per statistic.
"""

from __future__ import annotations

import numpy as np

from methylgrid.operators.vectors import CANCELLATION_THRESHOLD, iter_row_blocks

Sums = dict[str, np.ndarray]

# A deviation this small relative to the mean is treated as floating-point rounding error.
ZERO_VARIANCE_TOLERANCE = 1e-12


def centred_sums(x: np.ndarray, y: np.ndarray) -> Sums:
    """Compute pairwise counts, means, sums of squared deviations and centred cross products."""
    (x_mask, x_values), (y_mask, y_values) = _split_mask_and_values(
        x
    ), _split_mask_and_values(y)
    n = x_mask @ y_mask.T
    mean_a = x_values @ y_mask.T / n.clip(1)
    mean_b = x_mask @ y_values.T / n.clip(1)
    sum_sq_a = x_values**2 @ y_mask.T
    sum_sq_b = x_mask @ (y_values**2).T
    m2_a = sum_sq_a - n * mean_a**2
    m2_b = sum_sq_b - n * mean_b**2
    comoment = x_values @ y_values.T - n * mean_a * mean_b

    # Recompute near-constant pairs in two passes, so that cancellation cannot hide zero variance.
    is_near_constant = (m2_a < CANCELLATION_THRESHOLD * sum_sq_a) | (
        m2_b < CANCELLATION_THRESHOLD * sum_sq_b
    )
    unstable_pairs = np.argwhere(is_near_constant & (n > 1))
    for batch in iter_row_blocks(len(unstable_pairs), x.shape[1]):
        i, j = unstable_pairs[batch].T
        pair_mask = x_mask[i] * y_mask[j]
        a = (x_values[i] - mean_a[i, j, None]) * pair_mask
        b = (y_values[j] - mean_b[i, j, None]) * pair_mask
        m2_a[i, j], m2_b[i, j] = (a * a).sum(axis=1), (b * b).sum(axis=1)
        comoment[i, j] = (a * b).sum(axis=1)
    return {
        "n": n,
        "mean_a": mean_a,
        "mean_b": mean_b,
        "spread_a": m2_a,
        "spread_b": m2_b,
        "product": comoment,
    }


def merge_centred(one: Sums, other: Sums) -> Sums:
    """Merge the :func:`centred_sums` of two sets of columns (Chan, Golub and LeVeque 1979)."""
    merged = add_sums(one, other)
    weight = other["n"] / merged["n"].clip(1)
    delta = {side: other[f"mean_{side}"] - one[f"mean_{side}"] for side in "ab"}
    for side in "ab":
        merged[f"mean_{side}"] = one[f"mean_{side}"] + weight * delta[side]
        merged[f"spread_{side}"] += one["n"] * weight * delta[side] ** 2
    merged["product"] += one["n"] * weight * delta["a"] * delta["b"]
    return merged


def add_sums(one: Sums, other: Sums) -> Sums:
    """Add the sums of two sets of columns element-wise."""
    return {name: one[name] + other[name] for name in one}


def squared_differences(x: np.ndarray, y: np.ndarray) -> Sums:
    """Compute pairwise counts and sums of squared differences (exactly 0 for equal vectors)."""
    (x_mask, x_values), (y_mask, y_values) = _split_mask_and_values(
        x
    ), _split_mask_and_values(y)
    sq_norm_sums = x_values**2 @ y_mask.T + x_mask @ (y_values**2).T
    sq_distances = sq_norm_sums - 2 * x_values @ y_values.T
    unstable_pairs = np.argwhere(sq_distances < CANCELLATION_THRESHOLD * sq_norm_sums)
    for batch in iter_row_blocks(len(unstable_pairs), x.shape[1]):
        i, j = unstable_pairs[batch].T
        sq_distances[i, j] = np.nansum(np.square(x[i] - y[j]), axis=1)
    return {"n": x_mask @ y_mask.T, "squares": sq_distances}


def _split_mask_and_values(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = ~np.isnan(block)
    return mask.astype(float), np.where(mask, block, 0.0)
