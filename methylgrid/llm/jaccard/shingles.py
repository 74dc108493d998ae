"""Represent documents as sets of hashed word n-grams, the rows of the incidence matrix."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from methylgrid.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from methylgrid.llm.words import TokenizedTexts, hash_windows


@dataclass(frozen=True)
class ShingleSets:
    """Sets in CSR layout: set ``i`` holds the distinct ``keys[bounds[i]:bounds[i + 1]]``."""

    keys: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of keys in each set."""
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at the given indices."""
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        return ShingleSets(
            self.keys[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.keys[a:b])
            for a, b in pairwise(self.bounds.tolist())
        ]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the sorted, distinct hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one n-gram of all its words, or none if blank.
    """
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    padding = width - 1
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    gram_counts = np.maximum(words.counts - padding, words.counts > 0)
    starts = words.bounds[:-1] + padding * np.arange(len(texts))
    grams = hash_windows(padded_hashes, width)[concat_ranges(starts, gram_counts)]
    offsets = lengths_to_offsets(gram_counts)
    for start, stop in pairwise(offsets.tolist()):
        grams[start:stop].sort()
    unique_indices = find_run_offsets(lengths_to_segment_ids(gram_counts), grams)[:-1]
    return ShingleSets(grams[unique_indices], np.searchsorted(unique_indices, offsets))
