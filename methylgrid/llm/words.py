"""Word tokenization and hashing, dictionary-encoded so each distinct word is processed once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from methylgrid.llm.arrays import lengths_to_offsets, byte_lengths

# Fibonacci hashing constant (2^64 / golden ratio): an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts.

    The words of text ``i`` are ``distinct`` indexed by ``codes[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace. The texts must not be null."""
        trimmed = pc.ascii_trim_whitespace(texts)
        has_words = byte_lengths(trimmed) > 0
        word_lists = pc.ascii_split_whitespace(trimmed.filter(has_words))
        counts = np.zeros(len(texts), np.int64)
        counts[has_words] = word_lists.value_lengths()
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in text order."""
        return hash_strings(self.distinct)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """Combine ``columns`` into one hash per row. The result depends on column order."""
    combined = columns[0].astype(np.uint64)
    for column in columns[1:]:
        combined *= _HASH_MULTIPLIER
        combined += column
    return combined


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` items starting at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    return combine_hashes(
        *(padded[offset : offset + len(hashes)] for offset in range(width))
    )


def assign_buckets(values: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash 64-bit values uniformly to bucket ids, in the smallest dtype that holds ``n_buckets``."""
    hashed = values.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)
    return (hashed * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(n_buckets)
    )
