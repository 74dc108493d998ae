"""Find similar pairs in one tile of the product of the incidence matrix and its transpose."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from methylgrid.llm.arrays import lengths_to_segment_ids, find_run_offsets
from methylgrid.llm.jaccard.shingles import ShingleSets

_PANEL_COLUMNS = 1 << 10


def find_similar_pairs(
    sets: ShingleSets,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of pairs with Jaccard similarity at least ``threshold``.

    If ``left_rows`` and ``right_rows`` are the same object, each unordered pair is returned once.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    left = sets.take(left_rows)
    right = sets.take(right_rows)
    left_sizes = left.sizes[:, None]
    right_sizes = right.sizes
    min_overlap = -(
        -numerator * (left_sizes + right_sizes) // (numerator + denominator)
    )
    pair_mask = min_overlap <= np.minimum(left_sizes, right_sizes)
    if left_rows is right_rows:
        pair_mask, right = np.triu(pair_mask, 1), left
    if pair_mask.any():
        pair_mask &= count_overlaps(left, right) >= min_overlap
    left_indices, right_indices = np.nonzero(pair_mask)
    return left_rows[left_indices], right_rows[right_indices]


def count_overlaps(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the matrix of intersection sizes between left and right sets.

    If ``left`` and ``right`` are the same object, only off-diagonal entries are meaningful.

    Columns that cannot contribute are pruned. The rest are multiplied in dense panels, each limited
    to its non-empty rows. Columns are ordered by first occurrence, which keeps the panels small.
    """
    encoded = pa.array(left.keys if left is right else np.append(left.keys, right.keys))
    encoded = encoded.dictionary_encode()
    columns = encoded.indices.to_numpy()
    n_columns = len(encoded.dictionary)
    left_columns = columns[: len(left.keys)]
    right_columns = columns[len(columns) - len(right.keys) :]
    pair_counts = np.bincount(left_columns, minlength=n_columns)
    pair_counts *= np.bincount(right_columns, minlength=n_columns)
    is_shared = pair_counts > (left is right)
    column_map = np.where(is_shared, np.cumsum(is_shared) - 1, -1)

    overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    panels = _iter_panels(left, column_map[left_columns]), _iter_panels(
        right, column_map[right_columns]
    )
    for (left_rows, left_panel), (right_rows, right_panel) in zip(*panels, strict=True):
        overlaps[np.ix_(left_rows, right_rows)] += (left_panel @ right_panel.T).astype(
            np.int64
        )
    return overlaps


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges ``(src, dst)``."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels


def _iter_panels(
    sets: ShingleSets, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows = lengths_to_segment_ids(sets.sizes)[columns >= 0]
    columns = columns[columns >= 0]
    panel_ids, panel_columns = np.divmod(columns, _PANEL_COLUMNS)
    order = np.argsort(panel_ids, kind="stable")
    for start, stop in pairwise(find_run_offsets(panel_ids[order]).tolist()):
        entries = order[start:stop]
        row_offsets = find_run_offsets(rows[entries])
        panel = np.zeros((len(row_offsets) - 1, _PANEL_COLUMNS), np.float32)
        panel[lengths_to_segment_ids(np.diff(row_offsets)), panel_columns[entries]] = 1
        yield rows[entries[row_offsets[:-1]]], panel
