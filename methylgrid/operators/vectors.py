"""NumPy helpers for the bounded batches of vectors processed by a Spark task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Target element count for temporary matrices, chosen to fit in a CPU core's cache.
_BLOCK_ELEMENTS = 1 << 18
_PANEL_COLUMNS = 1 << 11
# Number of similar vectors screened per batch.
_SCREEN_BATCH_ROWS = 256
# Up to this many element-wise differences, direct subtraction is cheaper than a matrix product.
_DIRECT_MAX_VALUES = 1 << 15

# A difference this small relative to its operands has lost precision and is recomputed.
CANCELLATION_THRESHOLD = 1e-5


class VectorGroups(NamedTuple):
    """Weighted vectors sorted by ``numbers``, their zero-based group IDs."""

    vectors: np.ndarray
    weights: np.ndarray
    numbers: np.ndarray


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix, with NaN for null elements."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one entry per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_row_blocks(n_rows: int, row_width: int) -> Iterator[slice]:
    """Yield row slices sized to keep a temporary matrix of ``row_width`` columns small."""
    block_size = max(16, _BLOCK_ELEMENTS // max(row_width, 1))
    return (
        slice(start, min(start + block_size, n_rows))
        for start in range(0, n_rows, block_size)
    )


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct integer to the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts)[1:], strict=True))


def iter_squared_distance_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared Euclidean distances from row blocks of ``left`` to all of ``right``.

    Each block uses one matrix product. Only very close pairs are recomputed by direct
    subtraction, so identical vectors give exactly 0.
    """
    x, y = left - right[0], right - right[0]
    x_sq_norms, y_sq_norms = (np.einsum("ij,ij->i", side, side) for side in (x, y))
    x_terms = np.column_stack([x, x_sq_norms, np.ones(len(x))])
    y_terms = np.vstack([-2 * y.T, np.ones(len(y)), y_sq_norms])
    for rows in iter_row_blocks(len(left), len(right)):
        sq_distances = x_terms[rows] @ y_terms
        thresholds = CANCELLATION_THRESHOLD * 2 * x_sq_norms[rows, None]
        if not sq_distances.min() >= thresholds.max():
            close_indices = np.flatnonzero(sq_distances < thresholds)
            for chunk in iter_row_blocks(len(close_indices), left.shape[1]):
                i, j = np.divmod(close_indices[chunk], len(right))
                sq_distances[i, j] = np.square(left[rows][i] - right[j]).sum(axis=1)
        yield rows, sq_distances


def iter_distance_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield Euclidean distances in the same blocks as :func:`iter_squared_distance_blocks`."""
    return (
        (rows, np.sqrt(block, out=block))
        for rows, block in iter_squared_distance_blocks(left, right)
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the full Euclidean distance matrix, assembled from :func:`iter_distance_blocks`."""
    matrix = np.empty((len(left), len(right)))
    for rows, block in iter_distance_blocks(left, right):
        matrix[rows] = block
    return matrix


def weighted_distance_sums(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of distances from each vector in ``left`` to all of ``right``."""
    sums = np.zeros(len(left))
    for start in range(0, len(right), _PANEL_COLUMNS):
        panel = slice(start, start + _PANEL_COLUMNS)
        if (
            left.size * len(right[panel]) <= _DIRECT_MAX_VALUES
            or min(len(left), len(right)) < 3
        ):
            diffs = left[:, None] - right[panel]
            sums += np.sqrt(np.einsum("ijk,ijk->ij", diffs, diffs)) @ weights[panel]
        else:
            for rows, block in iter_distance_blocks(left, right[panel]):
                sums[rows] += block @ weights[panel]
    return sums


def find_k_nearest(
    left: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of up to ``k`` nearest ``right`` vectors per ``left`` vector."""
    k = min(k, len(right))
    indices = np.empty((len(left), k), np.int32)
    distances = np.empty((len(left), k))
    for rows, block in iter_distance_blocks(left, right):
        nearest = (
            block.argmin(axis=1)[:, None]
            if k == 1
            else block.argpartition(k - 1, axis=1)[:, :k]
        )
        indices[rows], distances[rows] = nearest, np.take_along_axis(
            block, nearest, axis=1
        )
    return indices, distances


def group_distance_sums(left: VectorGroups, right: VectorGroups) -> np.ndarray:
    """Return the weighted sum of pairwise vector distances for every pair of groups."""
    shape = left.numbers[-1] + 1, right.numbers[-1] + 1
    # Rows are aggregated first, so put the side with the larger groups on the left.
    if len(left.numbers) * shape[1] < len(right.numbers) * shape[0]:
        return np.ascontiguousarray(group_distance_sums(right, left).T)
    sums = np.zeros(shape)
    for start in range(0, len(right.vectors), _PANEL_COLUMNS):
        panel = VectorGroups(
            *(column[start : start + _PANEL_COLUMNS] for column in right)
        )
        columns = slice(panel.numbers[0], panel.numbers[-1] + 1)
        group_starts = np.flatnonzero(np.diff(panel.numbers, prepend=-1))
        for rows, block in iter_distance_blocks(left.vectors, panel.vectors):
            group_ids, weights = left.numbers[rows], left.weights[rows]
            group_bounds = pairwise(
                np.flatnonzero(np.diff(group_ids, prepend=-1, append=-1)).tolist()
            )
            block = np.array([weights[a:b].dot(block[a:b]) for a, b in group_bounds])
            block *= panel.weights
            if len(group_starts) < len(panel.numbers):
                block = np.add.reduceat(block, group_starts, axis=1)
            sums[group_ids[0] : group_ids[-1] + 1, columns] += block
    return sums


def iter_candidate_pairs(
    vectors: np.ndarray,
    radii: np.ndarray,
    left: np.ndarray,
    right: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield batches of index pairs whose distance may be within either vector's radius.

    Pairs are drawn from ``left`` and ``right``, or from ``left`` alone if ``right`` is None. No
    qualifying pair is missed or duplicated. Each batch includes the number of pairs compared.
    """
    if not len(left):
        return
    pivot_ids, pivot_distances = map(
        np.ravel,
        find_k_nearest(vectors[left], vectors[left[:: 4 * _SCREEN_BATCH_ROWS]], 1),
    )
    order = np.lexsort([pivot_distances + radii[left], pivot_ids])
    left = left[order]
    bounds = np.flatnonzero(np.diff(pivot_ids[order], prepend=-1, append=-1))
    for start, stop in pairwise(bounds):
        members = left[start:stop]
        candidates = left[start:] if right is None else right
        x = vectors[members] - vectors[members[0]]
        y = vectors[candidates] - vectors[members[0]]
        for i, j, n_compared in _prune_pairs(x, radii[members], y, radii[candidates]):
            is_new = i < j if right is None else slice(None)
            yield members[i[is_new]], candidates[j[is_new]], n_compared


def _prune_pairs(
    x: np.ndarray, x_radii: np.ndarray, y: np.ndarray, y_radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Prune pairs by vector norm, then by float32 distance with a margin for rounding error."""
    x_norms, y_norms = (np.sqrt(np.einsum("ij,ij->i", side, side)) for side in (x, y))
    scale = max(x_norms.max(), y_norms.max(initial=0)) or 1.0
    safety_factor = 1 - 4 * (x.shape[1] + 8) * float(np.finfo(np.float32).eps)
    x_terms, y_terms = (
        np.ones((len(side), x.shape[1] + 2), np.float32) for side in (x, y)
    )
    x_terms[:, :-2], x_terms[:, -2] = x * (-2 / scale), safety_factor * np.square(
        x_norms / scale
    )
    y_terms[:, :-2], y_terms[:, -1] = y * (1 / scale), safety_factor * np.square(
        y_norms / scale
    )
    x_thresholds, y_thresholds = (
        np.square(np.clip(radii / scale, 1e-15, 3)).astype(np.float32)
        for radii in (x_radii, y_radii)
    )
    for start in range(0, len(x), _SCREEN_BATCH_ROWS):
        batch = slice(start, start + _SCREEN_BATCH_ROWS)
        max_norms = np.maximum(
            (x_norms + x_radii)[batch].max(), x_norms[batch].max() + y_radii
        )
        candidates = np.flatnonzero(safety_factor * y_norms <= max_norms)
        matches = [np.zeros(0, np.int64)]
        n_rows = len(x[batch])
        for chunk in iter_row_blocks(len(candidates), 2 * n_rows):
            sq_distances = y_terms.take(candidates[chunk], axis=0) @ x_terms[batch].T
            is_close = (sq_distances <= x_thresholds[batch]) | (
                sq_distances <= y_thresholds[candidates[chunk], None]
            )
            matches.append(np.flatnonzero(is_close) + chunk.start * n_rows)
        j, i = np.divmod(np.concatenate(matches), n_rows)
        yield start + i, candidates[j], n_rows * len(candidates)
