"""Build the CRF graph for a batch of texts.

A word is a personal data candidate if it is capitalised or contains a digit or an at-sign.
Candidates become nodes, as do their other mentions in the same text, matched case-insensitively.
All remaining words are fixed to the label "other": they break the chain and provide context
features, but need no node.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from methylgrid.llm.arrays import byte_lengths, lengths_to_segment_ids
from methylgrid.llm.inputs import WHITE_SPACE
from methylgrid.llm.personal_data.crf import Graph
from methylgrid.llm.personal_data.patterns import PATTERN_KINDS, Span, match_patterns
from methylgrid.llm.words import TokenizedTexts, combine_hashes, hash_strings

_PUNCTUATION = ".,;:!?\"'“”‘’«»<>[]{}*#%&$|"
_WORD_PATTERN = re.compile(f"[^{WHITE_SPACE}]+")
_MASKED_AT_PATTERN = r"[\[(]at[\])]"
_MAX_WORD_BYTES = 320
# Coarse word classes. Those from "number" onwards also have fine-grained word shapes.
_WORD_CLASSES = (
    "plain",
    "capitalised",
    "upper case",
    *PATTERN_KINDS,
    "masked email",
    "number",
    "mixed",
)
_SHAPE_LENGTH = 24


def hyphenate(text: str, matched: Sequence[Span]) -> str:
    """Replace spaces inside pattern matches with hyphens, so each match is tokenised as one word."""
    space_positions = {
        pos
        for _, start, end in matched
        for pos in range(start, end)
        if text[pos] == " "
    }
    return "-".join(
        text[a + 1 : b] for a, b in pairwise([-1, *sorted(space_positions), len(text)])
    )


def build_graph(texts: Sequence[str]) -> tuple[Graph, np.ndarray]:
    """Return the graph and each node's word index within its text."""
    words = TokenizedTexts.split(pa.array(texts, pa.string()))
    trimmed_words = pc.utf8_trim(words.distinct, _PUNCTUATION)
    classes, shapes = _classify_words(trimmed_words)
    word_hashes = _hash_normalised_words(trimmed_words)
    positions = _find_mentions(words, word_hashes, classes > 0)
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    text_starts = words.bounds[text_indices]
    text_ends = words.bounds[text_indices + 1]

    def lookup(values: np.ndarray, offset: int) -> np.ndarray:
        shifted = values[words.codes.take(positions + offset, mode="clip")]
        return shifted * (
            (text_starts <= positions + offset) & (positions + offset < text_ends)
        )

    lowercase_hashes = hash_strings(pc.utf8_lower(words.distinct))
    rtrimmed_lengths = byte_lengths(pc.utf8_rtrim(words.distinct, _PUNCTUATION))
    shapes_with_punct = combine_hashes(
        shapes, (rtrimmed_lengths < byte_lengths(words.distinct)) + np.uint64(1)
    )
    word_class = lookup(classes, 0)
    shape = lookup(shapes, 0)
    prev_word = lookup(lowercase_hashes, -1)
    prev2_word = lookup(lowercase_hashes, -2)
    feature_templates = (
        [word_class],
        [shape],
        [lookup(lowercase_hashes, 0)],
        [word_class, prev_word],
        [word_class, prev2_word, lookup(shapes_with_punct, -1)],
        [word_class, prev2_word, prev_word],
        [word_class, lookup(lowercase_hashes, 1)],
        [shape, lookup(shapes_with_punct, -1)],
        [lookup(shapes_with_punct, 0), lookup(shapes, 1)],
    )
    features = [
        combine_hashes(*parts, np.uint64(i))
        for i, parts in enumerate(feature_templates)
    ]
    left_nodes = np.flatnonzero(
        (np.diff(positions) == 1) & (np.diff(text_indices) == 0)
    )
    chain = np.stack([left_nodes, left_nodes + 1])
    return (
        Graph(np.stack(features), text_indices, lookup(word_hashes, 0), chain),
        positions - text_starts,
    )


def locate_words(text: str, word_indices: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and end offsets of the given words, excluding surrounding punctuation."""
    words = list(_WORD_PATTERN.finditer(text))
    offsets = []
    for word in map(words.__getitem__, word_indices.tolist()):
        start = word.end() - len(word[0].lstrip(_PUNCTUATION))
        offsets.append((start, word.start() + len(word[0].rstrip(_PUNCTUATION))))
    return offsets


def _classify_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's index in ``_WORD_CLASSES`` and its shape code."""

    def mask_long_words(flags: pa.Array) -> np.ndarray:
        return flags.to_numpy(zero_copy_only=False) & (
            byte_lengths(words) <= _MAX_WORD_BYTES
        )

    is_capitalised = mask_long_words(
        pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1))
    )
    classes = is_capitalised * (np.uint64(1) + mask_long_words(pc.utf8_is_upper(words)))
    shapes = classes.copy()
    special_indices = np.flatnonzero(
        mask_long_words(pc.match_substring_regex(words, f"[0-9@]|{_MASKED_AT_PATTERN}"))
    )
    class_shape_pairs = [
        _get_class_and_shape(word) for word in words.take(special_indices).to_pylist()
    ]
    classes[special_indices] = [
        _WORD_CLASSES.index(name) for name, _ in class_shape_pairs
    ]
    shapes[special_indices] = hash_strings(
        pa.array([shape for _, shape in class_shape_pairs], pa.string())
    )
    return classes, shapes


def _get_class_and_shape(word: str) -> tuple[str, str]:
    """Return the class and shape of a word that contains a digit or an at-sign."""
    if spans := match_patterns(word):
        return spans[0].kind, spans[0].kind
    if re.search(rf"\w{_MASKED_AT_PATTERN}\w", word):
        return "masked email", "masked email"
    shape = re.sub(r"\d", "0", re.sub(r"[^\W\d]+", "a", word))
    return "mixed" if "a" in shape else "number", shape[:_SHAPE_LENGTH]


def _find_mentions(
    words: TokenizedTexts, word_hashes: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Return the positions of words whose normalised hash matches a candidate in the same text."""
    keys = combine_hashes(
        lengths_to_segment_ids(words.counts), word_hashes[words.codes]
    )
    is_mention = pc.is_in(keys, pa.array(keys[is_candidate[words.codes]]))
    return np.flatnonzero(is_mention.to_numpy(zero_copy_only=False))


def _hash_normalised_words(words: pa.Array) -> np.ndarray:
    """Hash each word, ignoring case, separators, possessives and area codes."""
    lowercased = pc.utf8_lower(words)
    normalised = pc.replace_substring_regex(lowercased, r"['’]s$|[-+.()/]", "")
    normalised = pc.replace_substring_regex(normalised, r"^[0-9]+([0-9]{7})$", r"\1")
    return hash_strings(normalised)
