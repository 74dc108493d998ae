"""Train the CRF tagger and use it to detect personal data. Tagging requires no shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle, islice, pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.llm.arrays import split_batches_by_bytes, find_run_offsets
from methylgrid.llm.inputs import select_id_and_text
from methylgrid.llm.personal_data.crf import SkipChainCrf
from methylgrid.llm.personal_data.graph import build_graph, hyphenate, locate_words
from methylgrid.llm.personal_data.patterns import PATTERN_KINDS, Span, match_patterns
from methylgrid.llm.personal_data.surrogates import LabelledExample, insert_surrogates

LABELS = ("other", *PATTERN_KINDS, "name")
N_EXAMPLES = 1_000
MAX_EXAMPLE_BYTES = 3_000
MIN_CONFIDENCE = 0.8
_MULTI_WORD_KINDS = ("card", "phone", "name")
# Fallback for when the corpus has no text short enough to train on.
_FILLER_TEXT = (
    "The report is one of many that were sent by post in the year after. " * 12
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def fit_tagger(examples: Sequence[LabelledExample]) -> SkipChainCrf:
    """Train a tagger on labelled texts. Each word is labelled with the kind of an overlapping span."""
    texts = [hyphenate(text, match_patterns(text)) for text, _ in examples]
    graph, word_indices = build_graph(texts)
    labels = np.zeros(len(word_indices), np.int64)
    for start, stop in pairwise(find_run_offsets(graph.text_nos).tolist()):
        text_idx = graph.text_nos[start]
        word_starts, word_ends = np.array(
            locate_words(texts[text_idx], word_indices[start:stop])
        ).T
        for span in examples[text_idx].spans:
            labels[start:stop][(word_starts < span.end) & (span.start < word_ends)] = (
                LABELS.index(span.kind)
            )
    return SkipChainCrf.fit(graph, labels, len(LABELS))


def bootstrap_tagger(
    docs: DataFrame,
    n_examples: int = N_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = 0,
) -> SkipChainCrf:
    """Train a tagger without manual labels by inserting surrogates into randomly sampled documents.

    The sample has at most ``n_examples`` untruncated texts of at most ``max_example_bytes`` each.
    """
    sample_key = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(max(docs.count(), 1))
    )
    sample_rows = (
        docs.select(sample_key.alias("draw"), "text")
        .where(
            (F.col("draw") < 4 * n_examples)
            & (F.octet_length("text") <= max_example_bytes)
        )
        .orderBy("draw", "text")
        .take(n_examples)
    )
    texts = [row.text for row in sample_rows] or [_FILLER_TEXT]
    rng = Random(seed)
    return fit_tagger(
        [insert_surrogates(text, rng) for text in islice(cycle(texts), n_examples)]
    )


def find_personal_data(
    docs: DataFrame, tagger: SkipChainCrf, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return ``doc_id``, ``pattern_spans`` and ``spans`` (pattern and tagger spans) for each row.

    Each span has a ``kind`` from ``LABELS``, and a ``start`` and exclusive ``end`` in code points.
    Spans are sorted by kind, then by position. The tagger adds words whose label probability is at
    least ``min_confidence``, unless a pattern match already covers them.

    Null or empty texts have no spans, and long texts are not truncated. Rows with null ids and
    duplicate rows are all tagged, empty input returns no rows, and extra columns are ignored.
    """

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            texts = batch["text"].to_pylist()
            pattern_spans = [match_patterns(text) for text in texts]
            texts, spans = list(map(hyphenate, texts, pattern_spans)), list(
                pattern_spans
            )
            for text_idx, word_indices, labels in _tag_words(
                texts, tagger, min_confidence
            ):
                tagger_spans = _build_unmatched_spans(
                    texts[text_idx], word_indices, labels, pattern_spans[text_idx]
                )
                spans[text_idx] = sorted(
                    pattern_spans[text_idx] + tagger_spans, key=_span_sort_key
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "pattern_spans": pa.array(pattern_spans, _SPANS_ARROW_TYPE),
                    "spans": pa.array(spans, _SPANS_ARROW_TYPE),
                }
            )

    schema = f"doc_id long, pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}"
    return select_id_and_text(docs).mapInArrow(tag_batches, schema)


def _span_sort_key(span: Span) -> tuple[int, int, int]:
    return LABELS.index(span.kind), span.start, span.end


def _tag_words(
    texts: Sequence[str], tagger: SkipChainCrf, min_confidence: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the text index, word indices and labels for each text with tagged words."""
    graph, word_indices = build_graph(texts)
    marginals = tagger.marginals(graph)
    tagged_nodes = np.flatnonzero(marginals[1:].max(axis=0) >= min_confidence)
    labels = 1 + marginals[1:, tagged_nodes].argmax(axis=0)
    text_indices = graph.text_nos[tagged_nodes]
    word_indices = word_indices[tagged_nodes]
    for start, stop in pairwise(find_run_offsets(text_indices).tolist()):
        yield text_indices[start], word_indices[start:stop], labels[start:stop]


def _build_unmatched_spans(
    text: str,
    word_indices: np.ndarray,
    labels: np.ndarray,
    pattern_spans: Sequence[Span],
) -> list[Span]:
    """Build spans for tagged words not covered by a pattern match, merging multi-word values."""
    is_covered = np.zeros(len(text), bool)
    for span in pattern_spans:
        is_covered[span.start : span.end] = True
    spans: list[Span] = []
    for label, (start, end) in zip(
        labels.tolist(), locate_words(text, word_indices), strict=True
    ):
        kind = LABELS[label]
        if is_covered[start:end].all():
            continue
        continues_span = spans and (spans[-1].kind, spans[-1].end + 1) == (kind, start)
        if continues_span and kind in _MULTI_WORD_KINDS and text[start - 1] == " ":
            start = spans.pop().start
        spans.append(Span(kind, start, end))
    return spans
