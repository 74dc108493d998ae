"""The trie, both lattice recursions and the jobs built on them equal naive versions."""

from __future__ import annotations

import math
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace
from functools import cache
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from methylgrid.llm.inputs import resolve_tokenizer_path
from methylgrid.llm.pieces import lattice
from methylgrid.llm.pieces.coding import decode_pieces, encode_pieces
from methylgrid.llm.pieces.lattice import best_pieces, log_marginals
from methylgrid.llm.pieces.likelihood import score_documents
from methylgrid.llm.pieces.trie import STOP_LABEL, DoubleArrayTrie
from methylgrid.llm.pieces.vocabulary import Vocabulary
from methylgrid.llm.queries import PIECE_MODEL, lattice_likelihoods, piece_round_trip
from methylgrid.runtime import create_local_table
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    ascii_lower,
    documents,
    physical_plan,
    generate_text,
    read_corpus_rows,
    split_words,
)


class NaiveModel:
    """Segmentations by looking up every substring."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        surfaces = vocabulary.surfaces.to_pylist()
        ordinary = vocabulary.trie.value[vocabulary.trie.value >= 0]
        self.scores = {surfaces[no].decode(): vocabulary.scores[no] for no in ordinary}
        self.byte_score = vocabulary.scores[vocabulary.byte_ids[0]]

    def score(self, piece: str) -> float:
        fallback = (
            len(piece.encode()) * self.byte_score if len(piece) == 1 else -math.inf
        )
        return self.scores.get(piece, fallback)

    def all_segmentations(self, text: str) -> list[float]:
        firsts = [
            (self.score(text[:cut]), text[cut:]) for cut in range(1, len(text) + 1)
        ]
        rests = [
            (first, self.all_segmentations(rest))
            for first, rest in firsts
            if first > -1e9
        ]
        return (
            [first + rest for first, scores in rests for rest in scores]
            if text
            else [0.0]
        )

    def fold(self, text: str, combine) -> float:
        totals = [0.0]
        for end in range(1, len(text) + 1):
            starts = range(max(0, end - 16), end)
            totals.append(
                combine([totals[at] + self.score(text[at:end]) for at in starts])
            )
        return float(totals[-1])


@pytest.fixture(scope="module")
def naive(vocabulary) -> NaiveModel:
    return NaiveModel(vocabulary)


short_byte_strings = st.lists(
    st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=9
).map(bytes)


@settings(deadline=None)
@given(st.sets(short_byte_strings.map(lambda key: key[:3])), short_byte_strings)
def test_the_trie_finds_every_occurrence_of_every_key(keys, text):
    values = {key: no for no, key in enumerate(keys)}
    matches = DoubleArrayTrie.build(values).matches(np.array([*text, STOP_LABEL]))
    found = {
        (at, size, no)
        for size, ats, nos in matches
        for at, no in zip(ats, nos, strict=True)
    }
    places = [
        (at, key) for at in range(len(text)) for key in keys if text.startswith(key, at)
    ]
    assert found == {(at, len(key), values[key]) for at, key in places}


@settings(deadline=None, max_examples=60)
@given(texts=st.lists(st.text(" theinrsé語𐍈▁\n", max_size=10), max_size=5))
def test_the_recursions_agree_with_listing_all_segmentations(vocabulary, naive, texts):
    strings = pa.array(texts, pa.string())
    scores = list(map(naive.all_segmentations, texts))
    best = [
        vocabulary.scores[ids].sum()
        for ids in best_pieces(vocabulary, strings).to_pylist()
    ]
    assert best == pytest.approx([max(paths) for paths in scores])
    sums = [np.logaddexp.reduce(paths) for paths in scores]
    assert log_marginals(vocabulary, strings).tolist() == pytest.approx(sums)


text_fragments = st.sampled_from(
    ["a" * 45, "-" * 70, " " * 20, " the", "r", "é", "語", "𐍈", "\n"]
)


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(st.lists(text_fragments, max_size=6).map("".join), max_size=4),
    window=st.integers(1, 80),
    few=st.sampled_from([0, 2, 99]),
)
def test_results_do_not_depend_on_where_windows_end(vocabulary, texts, window, few):
    strings = pa.array(texts, pa.string())
    best = best_pieces(vocabulary, strings)
    sums = log_marginals(vocabulary, strings)
    with patch.multiple(lattice, WINDOW_BYTES=window, FEW_SEGMENTS=few):
        assert best_pieces(vocabulary, strings) == best
        assert log_marginals(vocabulary, strings) == pytest.approx(sums, rel=1e-12)


@pytest.mark.parametrize("letters", ["a", "-", "acgt"])
def test_a_segment_may_outlast_many_windows(vocabulary, naive, monkeypatch, letters):
    monkeypatch.setattr(lattice, "WINDOW_BYTES", 700)
    text = "".join(Random(0).choices(letters, k=5_003))
    (ids,) = best_pieces(vocabulary, pa.array([text])).to_pylist()
    assert b"".join(vocabulary.surfaces.take(ids).to_pylist()).decode() == text
    assert vocabulary.scores[ids].sum() == pytest.approx(naive.fold(text, max))
    (marginal,) = log_marginals(vocabulary, pa.array([text]))
    assert marginal == pytest.approx(naive.fold(text, np.logaddexp.reduce))


@pytest.mark.parametrize("recursion", [best_pieces, log_marginals])
def test_a_long_text_without_spaces_takes_little_memory(vocabulary, recursion):
    strings = pa.array(["漢字かな𐍈語。" * 200_000])
    tracemalloc.start()
    try:
        recursion(vocabulary, strings)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 25 * strings.nbytes


def test_a_batch_of_only_empty_texts_has_no_ids(spark, vocabulary):
    encoded = encode_pieces(documents(spark, ["", None], 1), vocabulary, verify=True)
    assert_same_rows(encoded.select("ids", "round_trip"), [([], True)] * 2)


def test_ranks_become_a_probability_distribution(vocabulary):
    assert 0.999 < np.exp(vocabulary.scores).sum() + math.exp(vocabulary.end_score) <= 1


def test_texts_get_their_best_segmentation_and_decode_exactly(
    spark, corpus, vocabulary, naive
):
    encoded = piece_round_trip(spark, corpus)
    assert "Exchange" not in physical_plan(encoded)
    rows = decode_pieces(encoded, vocabulary).collect()
    expected = [
        (no, text or "") for no, text in read_corpus_rows(corpus, "doc_id", "text")
    ]
    assert_same_rows([(row.doc_id, row.text) for row in rows], expected)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    for row in rows[:60]:
        best = naive.fold(f" {row.text}" if row.text else "", max)
        assert vocabulary.scores[row.ids].sum() == pytest.approx(best)
        assert row.n_byte_tokens == np.isin(row.ids, vocabulary.byte_ids).sum()


def test_a_unigram_model_encodes_as_sentencepiece_does(
    spark, vocabulary, tokenizers, tmp_path
):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(resolve_tokenizer_path(PIECE_MODEL, tokenizers), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores, strict=True):
        piece.score = score
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    texts = [
        "Hello wörld,\nthis is 😀 𐍈 漢字!",
        *(generate_text(seed, 40) for seed in range(20)),
    ]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    unigram = Vocabulary.load(str(path))
    for variant in (unigram, replace(unigram, splits_at_spaces=False)):
        encoded = encode_pieces(documents(spark, texts), variant)
        assert_same_rows(encoded.select("doc_id", "ids"), enumerate(expected))


def test_any_ids_decode(spark, vocabulary):
    half_letter = int(vocabulary.byte_ids[0xC3])
    cases = [
        (None, ""),
        ([], ""),
        ([1, 272, 272, 2], "the the"),
        ([272, half_letter], "the�"),
    ]
    cases += [([272, odd], "the ⁇ ") for odd in (0, None, -1, 32_000)]
    rows = create_local_table(
        spark, [(ids, "old") for ids, _ in cases], "ids array<int>, text string"
    )
    assert_same_rows(decode_pieces(rows, vocabulary), cases)


def test_likelihoods_equal_sums_over_each_token(spark, corpus, vocabulary):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = read_corpus_rows(corpus, "doc_id", "text")
    docs = [(no, [*split_words(ascii_lower(text)), None]) for no, text in rows]
    counts = Counter(
        token for no, tokens in docs if not is_held_out(no) for token in tokens
    )
    fitted, spaced = vocabulary, pa.array(
        [f" {word}" for word in counts if word], pa.string()
    )
    for _ in range(2):
        uses = Counter(best_pieces(fitted, spaced).flatten().to_pylist())
        weights = [uses[no] + math.exp(score) for no, score in enumerate(fitted.scores)]
        fitted = replace(fitted, scores=np.log(np.array(weights) / (uses.total() + 1)))
    model = NaiveModel(fitted)
    total = counts.total()
    expected = []

    @cache
    def marginal(word: str | None) -> float:
        paths = (
            model.fold(f" {word}", np.logaddexp.reduce)
            if word
            else vocabulary.end_score
        )
        whole = math.log(counts[word] - 0.75) if word in counts else -math.inf
        return np.logaddexp(whole, paths + math.log(0.75 * len(counts) + 1)) - math.log(
            total + 1
        )

    for no, tokens in docs:
        known = sum(token in counts for token in tokens)
        base = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        score = sum(map(marginal, tokens)) / math.log(10)
        expected.append((no, is_held_out(no), len(tokens), known, total, base, score))
    assert_same_rows(lattice_likelihoods(spark, corpus), expected)


@pytest.mark.parametrize("room", [0, 4_000])
def test_joined_words_score_like_broadcast_ones(spark, many_slices, vocabulary, room):
    docs = documents(
        spark, [(seed % 9, generate_text(seed % 12), "web") for seed in range(40)]
    )
    expected = collect_tuples(score_documents(docs, vocabulary))
    assert_same_rows(
        score_documents(docs, vocabulary, frequent_word_bytes=room), expected
    )


def test_the_model_learns_from_the_training_rows_and_no_others(spark, vocabulary):
    # Words made up for the test, which the vocabulary's own scores find improbable.
    words = [a + b for a in ("zu", "qo", "xi") for b in ("vrak", "plif", "gnu")]
    chance = Random(0)
    texts = [" ".join(chance.choices(words, k=30)) for _ in range(20)]
    first, second = (
        score_documents(
            documents(spark, [other, *texts]), vocabulary, F.col("doc_id") < 2
        )
        .where("doc_id = 1")
        .first()
        for other in ("", "zuvrak unseen " * 99)
    )
    assert first.held_out and first.score == pytest.approx(first.base_score, rel=0.02)
    assert first.score == pytest.approx(second.score, rel=1e-12)
