"""The segmentation lattice, with the Viterbi and forward algorithms over it (Kudo 2018).

Strings are concatenated, each terminated by ``STOP_LABEL``. Every path passes through the *cut
points*, the positions that no piece crosses. The segments between them are independent, so each
step is vectorised across all segments. Only one window of the lattice is held in memory at a time,
regardless of string length: a segment that extends past its window carries its last scores over to
the next one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from methylgrid.llm.arrays import (
    byte_lengths,
    flatten_bytes,
    to_list_array,
    concat_ranges,
)
from methylgrid.llm.pieces.trie import STOP_LABEL
from methylgrid.llm.pieces.vocabulary import Vocabulary

WINDOW_BYTES = 1 << 17
# With this many segments or fewer left, a scalar loop over their pieces beats a vectorised step.
FEW_SEGMENTS = 4
_MAX_UTF8_CHAR_BYTES = 4


class _Semiring(NamedTuple):
    """Defines how to combine the scores of paths that end at the same position.

    ``of_rows`` takes end positions and, for each, a row of final pieces and a row of path scores.
    ``of_two`` is the scalar equivalent for two scores.
    """

    of_rows: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    of_two: Callable[[float, float], float]


def best_pieces(vocabulary: Vocabulary, strings: pa.Array) -> pa.ListArray:
    """Return the piece ids of each string's most probable segmentation (Viterbi algorithm).

    Ties between pieces that end at the same position are broken in favour of the longest.
    """
    labels, offsets = _concat_with_stops(strings)
    sentinel_id = len(vocabulary.scores)
    backpointers = np.full(
        len(labels) + 1, sentinel_id, np.min_scalar_type(sentinel_id)
    )
    on_path = np.zeros(len(backpointers), bool)

    def viterbi_step(
        ends: np.ndarray, pieces: np.ndarray, path_scores: np.ndarray
    ) -> np.ndarray:
        best_indices = np.arange(
            0, path_scores.size, path_scores.shape[1]
        ) + path_scores.argmax(axis=1)
        backpointers[ends] = pieces.take(best_indices)
        return path_scores.take(best_indices)

    for cut_points, _ in _forward_pass(
        vocabulary, labels, _Semiring(viterbi_step, max)
    ):
        on_path[cut_points] = True
    _backtrack(on_path, backpointers, np.append(byte_lengths(vocabulary.surfaces), 0))
    ends = np.flatnonzero(on_path & (backpointers != sentinel_id))
    return to_list_array(
        backpointers[ends].astype(np.int32), np.searchsorted(ends, offsets)
    )


def log_marginals(vocabulary: Vocabulary, strings: pa.Array) -> np.ndarray:
    """Return each string's log probability, marginalised over segmentations (forward algorithm).

    The empty string has probability 1.
    """
    labels, offsets = _concat_with_stops(strings)
    log_semiring = _Semiring(
        lambda ends, pieces, path_scores: np.logaddexp.reduce(path_scores, axis=1),
        _log_add_exp,
    )
    log_probs = np.zeros(len(strings))
    for cut_points, scores in _forward_pass(vocabulary, labels, log_semiring):
        np.add.at(log_probs, np.searchsorted(offsets, cut_points) - 1, scores)
    return log_probs


def _concat_with_stops(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(strings)
    return np.insert(
        data.astype(np.int16), offsets[1:], STOP_LABEL
    ), offsets + np.arange(len(offsets))


def _log_add_exp(one: float, other: float) -> float:
    return max(one, other) + math.log1p(math.exp(-abs(one - other)))


def _backtrack(
    on_path: np.ndarray, backpointers: np.ndarray, piece_lengths: np.ndarray
) -> None:
    """Follow backpointers from the positions set in ``on_path``, marking each position visited."""
    for start in reversed(range(0, len(on_path), WINDOW_BYTES)):
        ends = start + np.flatnonzero(on_path[start : start + WINDOW_BYTES])
        while len(ends):
            ends = ends - piece_lengths[backpointers[ends]]
            ends = ends[~on_path[ends]]
            on_path[ends] = True
            ends = ends[ends >= start]


def _forward_pass(
    vocabulary: Vocabulary, labels: np.ndarray, semiring: _Semiring
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's cut points and the scores of the segments that end at them."""
    padding = max(_MAX_UTF8_CHAR_BYTES, int(byte_lengths(vocabulary.surfaces).max()))
    padded = np.pad(labels, padding, constant_values=STOP_LABEL)
    frontier = np.zeros(padding + 1)
    for start in range(0, len(labels), WINDOW_BYTES):
        window = _LatticeWindow(
            vocabulary, padded[start : start + WINDOW_BYTES + 2 * padding], frontier
        )
        yield window.sweep(semiring, offset=start - padding)
        frontier = window.frontier()


class _LatticeWindow:
    """A lattice window over positions ``(first, last]`` of labels that are padded on both sides.

    ``pieces[end, -length]`` is the id of the piece of ``length`` bytes that ends at ``end``, and
    ``reached[end]`` is the forward score from the previous cut point to ``end``. ``frontier``
    supplies the forward scores for the left padding.
    """

    def __init__(
        self, vocabulary: Vocabulary, labels: np.ndarray, frontier: np.ndarray
    ) -> None:
        self.first = len(frontier) - 1
        self.last = len(labels) - self.first
        self.labels = np.append(labels, np.int32(STOP_LABEL))
        self.scores = np.append(vocabulary.scores, -np.inf)
        self.pieces, self.is_cut = _find_pieces(vocabulary, self.labels)
        self.width = self.pieces.shape[1]
        self.reached = np.zeros(len(self.pieces))
        self.reached[: len(frontier)] = frontier

    def frontier(self) -> np.ndarray:
        """Return the forward scores that initialise the next window. Call after ``sweep``."""
        return self.reached[self.last - self.first : self.last + 1]

    def sweep(self, semiring: _Semiring, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return cut points and segment scores. ``offset`` maps local positions to global ones."""
        prev_scores = sliding_window_view(self.reached, self.width)
        total_scores = np.zeros(len(self.reached))

        def update_scores(ends: np.ndarray) -> None:
            pieces = self.pieces.take(ends, axis=0)
            path_scores = prev_scores[ends - self.width] + self.scores.take(pieces)
            total_scores[ends] = combined = semiring.of_rows(
                ends + offset, pieces, path_scores
            )
            self.reached[ends] = np.where(self.is_cut[ends], 0, combined)

        cut_points = (
            self.first + 1 + np.flatnonzero(self.is_cut[self.first + 1 : self.last + 1])
        )
        ends, stops = np.append(self.first, cut_points), np.append(
            cut_points, self.last
        )
        is_active = (ends < stops) & (self.labels[ends] != STOP_LABEL)
        while np.count_nonzero(is_active) > FEW_SEGMENTS:
            ends, stops = ends[is_active] + 1, stops[is_active]
            update_scores(ends)
            is_active = ends < stops
        for end, stop in zip(ends[is_active], stops[is_active], strict=True):
            self._walk(end + 1, stop, semiring.of_two)
            update_scores(np.arange(end + 1, stop + 1))
        return cut_points + offset, total_scores[cut_points]

    def _walk(
        self, start: int, stop: int, combine: Callable[[float, float], float]
    ) -> None:
        """Fill ``reached[start:stop]`` one piece at a time. The range must contain no cut point."""
        scores = self.scores.take(self.pieces[start:stop])
        rows, columns = np.nonzero(np.isfinite(scores))
        forward_scores = self.reached[start - self.width : start].tolist() + [
            -math.inf
        ] * len(scores)
        edges = rows + columns, rows + self.width, scores[rows, columns]
        for source, target, score in zip(*map(memoryview, edges), strict=True):
            forward_scores[target] = combine(
                forward_scores[target], forward_scores[source] + score
            )
        self.reached[start:stop] = forward_scores[self.width :]


def _find_pieces(
    vocabulary: Vocabulary, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return piece ids by end position and length, with byte fallback, and the cut point mask."""
    sentinel_id = len(vocabulary.scores)
    matches = list(vocabulary.trie.matches(labels))
    width = max([_MAX_UTF8_CHAR_BYTES, *(length for length, _, _ in matches)])
    pieces = np.full(
        (len(labels) + 1, width), sentinel_id, np.min_scalar_type(sentinel_id)
    )
    furthest_ends = np.arange(len(pieces))
    for length, starts, piece_ids in matches:
        pieces[starts + length, -length] = piece_ids
        furthest_ends[starts + 1] = starts + length

    char_starts = np.flatnonzero(labels & 0xC0 != 0x80)
    char_lengths = np.diff(char_starts, append=len(labels))
    is_unknown = (pieces[char_starts + char_lengths, -char_lengths] == sentinel_id) & (
        labels[char_starts] != STOP_LABEL
    )
    fallback_positions = concat_ranges(
        char_starts[is_unknown], char_lengths[is_unknown]
    )
    pieces[fallback_positions + 1, -1] = vocabulary.byte_ids[labels[fallback_positions]]
    return pieces, np.maximum.accumulate(furthest_ends) == np.arange(len(pieces))
