"""Test PII pattern matching against reference regexes, and CRF tagging of what they miss.

All names, addresses and numbers in these tests are synthetic.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from methylgrid.llm.personal_data.crf import BeliefPropagation, SkipChainCrf
from methylgrid.llm.personal_data.graph import build_graph
from methylgrid.llm.personal_data.patterns import PATTERN_KINDS, match_patterns
from methylgrid.llm.personal_data.surrogates import insert_surrogates
from methylgrid.llm.personal_data.tagging import bootstrap_tagger, find_personal_data
from methylgrid.llm.queries import personal_data_spans
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, physical_plan, generate_text, read_corpus_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._+- ()é٣",
    "b.c",
    "1",
    "0255",
    "256",
    "1.2.",
    "555-0100",
    "4111111111111111",
]


def find_reference_matches(text: str) -> list[tuple]:
    def is_valid_match(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
        )
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return max(map(float, match.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark) -> SkipChainCrf:
    return bootstrap_tagger(
        documents(spark, [generate_text(seed, 150) for seed in range(300)])
    )


def tag_spans(spark, tagger: SkipChainCrf, texts: list[str]) -> list[list[tuple]]:
    rows = (
        find_personal_data(documents(spark, texts), tagger).orderBy("doc_id").collect()
    )
    return [[tuple(span) for span in row.spans] for row in rows]


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_patterns_match_reference_regexes(text):
    assert match_patterns(text) == find_reference_matches(text)


def test_long_runs_take_linear_time():
    assert match_patterns(f"{'a' * 500_000}@ {'1' * 500_000}.1 +1{' ' * 500_000}") == []


def test_pattern_spans_are_preserved_and_clean_texts_have_no_spans(spark, corpus):
    spans_df = personal_data_spans(spark, corpus)
    assert "Exchange" not in physical_plan(spans_df)
    expected = []
    spans_by_digest = {}
    candidate_ids = set()
    for doc_id, text in read_corpus_rows(corpus, "doc_id", "text"):
        spans = [
            "{}:{}:{}".format(*span) for span in find_reference_matches(text or "")
        ]
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in PATTERN_KINDS
        ]
        expected.append((doc_id, *counts, digest))
        spans_by_digest[digest] = set(spans)
        if re.search("@|[0-9.]{7}|[0-9]{3}", text or ""):
            candidate_ids.add(doc_id)
    rows = spans_df.collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        spans_by_digest[row.base_sha256] <= set(row.spans.split(",")) for row in rows
    )
    assert {row.doc_id for row in rows if row.spans} <= candidate_ids


def test_skip_edges_propagate_labels_to_distant_mentions(spark, tagger):
    suffix = "ka lo Quimby mi ne su ta ri vo be Quimby's da fu 555-0142 hi"
    cued_text = f"su Dr. Quimby ta call 555-0142 ri {generate_text(1)} {suffix}"
    spans, uncued_spans = tag_spans(
        spark, tagger, [cued_text, f"{generate_text(1)} {suffix}"]
    )
    assert [(kind, cued_text[start:end]) for kind, start, end in spans] == [
        *[("phone", "555-0142")] * 2,
        *[("name", "Quimby")] * 2,
        ("name", "Quimby's"),
    ]
    assert uncued_spans == []
    (chain_only_spans,) = tag_spans(
        spark, replace(tagger, agreement=0 * tagger.agreement), [cued_text]
    )
    assert all(end < 40 for _, _, end in chain_only_spans)


def test_lowercase_mention_inherits_name_label_only_within_document(spark, tagger):
    suffix = f"{generate_text(1)} ka lo quimby mi ne"
    texts = [f"su Dr. Quimby ta {suffix}", suffix, f"su Quimby ta {suffix}"]
    spans, *uncued_spans = tag_spans(spark, tagger, texts)
    actual = [(kind, texts[0][start:end]) for kind, start, end in spans]
    assert actual == [("name", "Quimby"), ("name", "quimby")] and uncued_spans == [
        [],
        [],
    ]
    graph, word_indices = build_graph(["Quimby met quimby", "only quimby"])
    assert (graph.text_nos.tolist(), word_indices.tolist()) == ([0, 0], [0, 2])


def test_held_out_accuracy_depends_on_skip_edges(spark, tagger):
    def to_char_labels(span_lists) -> set[tuple]:
        spans = [
            (doc_idx, *span)
            for doc_idx, spans in enumerate(span_lists)
            for span in spans
        ]
        return {
            (doc_idx, kind, pos)
            for doc_idx, kind, start, end in spans
            for pos in range(start, end)
        }

    examples = [
        insert_surrogates(generate_text(seed, 150), Random(seed))
        for seed in range(1_000, 1_200)
    ]
    texts = [text for text, _ in examples]
    expected = to_char_labels(spans for _, spans in examples)
    predicted = to_char_labels(tag_spans(spark, tagger, texts))
    chain_only = to_char_labels(
        tag_spans(spark, replace(tagger, agreement=0 * tagger.agreement), texts)
    )
    assert len(predicted & expected) > 0.97 * len(predicted) and len(
        predicted & expected
    ) > 0.9 * len(expected)
    assert len(chain_only & expected) < 0.8 * len(expected)


def test_repeated_mentions_are_tagged_only_with_a_context_cue(spark, tagger):
    mentions = " ka lo Quimby mi." * 300
    texts = [f"{mentions} su Dr. Quimby ta", mentions + " Quimby" * 50]
    cued_spans, uncued_spans = tag_spans(spark, tagger, texts)
    assert len(cued_spans) == 301 and uncued_spans == []


def make_random_crf(skip_edges: list[list[int]]) -> tuple[np.ndarray, list[tuple]]:
    rng = np.random.default_rng(0)
    chain_edges = np.array([[0, 1, 3], [1, 2, 4]]), rng.normal(size=(3, 3))
    return rng.normal(size=(3, 5)), [
        chain_edges,
        (np.array(skip_edges), np.diag([0.2, 0.8, 1.1])),
    ]


def test_belief_propagation_is_exact_on_a_tree():
    unary, edges = make_random_crf([[2], [4]])
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise_score = sum(
            scores[tuple(labels[endpoints])].sum() for endpoints, scores in edges
        )
        exact[labels, range(5)] += np.exp(
            unary[labels, range(5)].sum() + pairwise_score
        )
    assert BeliefPropagation(unary, edges).of_nodes() == pytest.approx(
        exact / exact.sum(axis=0), abs=1e-5
    )


def test_loopy_belief_propagation_matches_sequential_message_passing():
    unary, edges = make_random_crf([[0, 0, 1], [2, 3, 4]])
    potentials = {
        (a, b): np.exp(scores)
        for endpoints, scores in edges
        for a, b in endpoints.T.tolist()
    }
    potentials |= {(b, a): potential.T for (a, b), potential in potentials.items()}
    messages = dict.fromkeys(potentials, np.ones(3))

    def compute_belief(node: int, exclude: int | None = None) -> np.ndarray:
        incoming = [
            message
            for (a, b), message in messages.items()
            if b == node and a != exclude
        ]
        unnormalised = np.prod([np.exp(unary[:, node]), *incoming], axis=0)
        return unnormalised / unnormalised.sum()

    for a, b in list(potentials) * 50:
        messages[a, b] = compute_belief(a, exclude=b) @ potentials[a, b]
    expected = np.column_stack([compute_belief(node) for node in range(5)])
    assert BeliefPropagation(unary, edges, sweeps=50).of_nodes() == pytest.approx(
        expected, abs=1e-5
    )
