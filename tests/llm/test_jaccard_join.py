"""Test that the blocked Jaccard join finds the same edges and components as brute force."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from methylgrid.llm.arrays import lengths_to_offsets
from methylgrid.llm.inputs import read_corpus_table
from methylgrid.llm.jaccard import blocking, join
from methylgrid.llm.jaccard.join import drop_near_duplicates, find_near_duplicates
from methylgrid.llm.jaccard.product import count_overlaps
from methylgrid.llm.jaccard.shingles import ShingleSets
from methylgrid.llm.queries import near_copy_components
from methylgrid.runtime import BROADCAST_BYTES_KEY
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    replace_random_words,
    generate_text,
    read_corpus_rows,
    split_words,
)


def brute_force_jaccard_join(
    rows: list[tuple], width: int = 5, similarity: str = "0.8"
) -> list[tuple]:
    shingles = {}
    for doc_id, text in sorted(
        (id_, text or "") for id_, text in rows if id_ is not None
    ):
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {" ".join(words[start : start + width]) for start in starts}
    components, degrees = {doc_id: doc_id for doc_id in shingles}, Counter()
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= Fraction(similarity) * len(
            shingles[left] | shingles[right]
        ):
            degrees.update([left, right])
            low, high = sorted([components[left], components[right]])
            components = {
                id_: low if root == high else root for id_, root in components.items()
            }
    results = {
        id_: (len(shingles[id_]), components[id_], degrees[id_]) for id_ in shingles
    }
    return [(id_, *results.get(id_, [None] * 3)) for id_, _ in rows]


def near_duplicate_texts() -> list[str]:
    """Return a large cluster with exact duplicates, an edit chain and texts sharing a passage."""
    texts = [
        replace_random_words(generate_text(1, 120), i % 5, i % 70) for i in range(100)
    ] + [generate_text(2, 60)]
    for step in range(25):
        texts.append(replace_random_words(texts[-1], 1, step))
    texts += [
        f"{generate_text(3, 60)} {generate_text(i, i % 20)}" for i in range(10, 50)
    ]
    Random(0).shuffle(texts)
    return texts


@pytest.fixture
def small_tiles(monkeypatch, configure, many_slices):
    """Lower the limits so a small corpus has hot n-grams, split blocks, pivots and shuffle joins."""
    configure(BROADCAST_BYTES_KEY, "0")
    monkeypatch.setattr(join, "SLICE_DOCUMENTS", 8)
    monkeypatch.setattr(join, "PIVOTED_BLOCK", 12)
    monkeypatch.setattr(join, "PIVOTS", 2)
    monkeypatch.setattr(blocking, "BUCKET_ENTRIES", 1_000)
    monkeypatch.setattr(blocking, "HOT_IN_CORPUS", 30)


def test_components_match_brute_force(spark, corpus):
    expected = brute_force_jaccard_join(read_corpus_rows(corpus, "doc_id", "text"))
    assert_same_rows(near_copy_components(spark, corpus), expected)


def test_large_clusters_across_tiles_count_each_edge_once(spark, small_tiles):
    texts = near_duplicate_texts()
    assert_same_rows(
        find_near_duplicates(documents(spark, texts)),
        brute_force_jaccard_join(list(enumerate(texts))),
    )


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark, small_tiles):
    texts = near_duplicate_texts()
    expected_ids = {
        (component,)
        for _, _, component, _ in brute_force_jaccard_join(list(enumerate(texts)))
    }
    assert_same_rows(
        drop_near_duplicates(documents(spark, texts)).select("doc_id"), expected_ids
    )


@pytest.mark.parametrize(("width", "similarity"), [(1, "0.5"), (2, "0.3")])
def test_custom_width_and_similarity_with_dense_overlaps(spark, width, similarity):
    rng = Random(width)
    texts = [
        " ".join(rng.choices("abcdefghijklmn", k=rng.randint(0, 7))) for _ in range(90)
    ]
    result_df = find_near_duplicates(documents(spark, texts), width, float(similarity))
    assert_same_rows(
        result_df, brute_force_jaccard_join(list(enumerate(texts)), width, similarity)
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    result_df = find_near_duplicates(documents(spark, texts))
    assert_same_rows(
        result_df, [(0, 100, 0, 1), (1, 80, 0, 1), (2, 100, 2, 0), (3, 79, 3, 0)]
    )


def test_drop_near_duplicates_preserves_all_columns(spark, odd_corpus):
    rows = read_corpus_rows(odd_corpus)
    results = brute_force_jaccard_join([row[:2] for row in rows])
    expected = [
        row for row, result in zip(rows, results, strict=True) if result[0] == result[2]
    ]
    assert_same_rows(
        drop_near_duplicates(read_corpus_table(spark, odd_corpus, "documents")),
        expected,
    )


key_sets = st.lists(
    st.builds(range, st.integers(0, 3_000), st.integers(0, 3_000)), max_size=6
)


@settings(deadline=None, max_examples=60)
@given(key_sets, key_sets)
def test_count_overlaps_matches_set_intersection(left_sets, right_sets):
    def to_shingle_sets(sets: list[range]) -> ShingleSets:
        keys = np.array([key for keys in sets for key in keys], np.uint64)
        return ShingleSets(
            keys, lengths_to_offsets(np.array([len(keys) for keys in sets], int))
        )

    expected = [
        [len(set(left) & set(right)) for right in right_sets] for left in left_sets
    ]
    assert (
        count_overlaps(to_shingle_sets(left_sets), to_shingle_sets(right_sets)).tolist()
        == expected
    )
