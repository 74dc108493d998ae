"""Test quality metrics against a naive implementation, and filtering by compression ratio bands."""

from __future__ import annotations

import base64
import string
from collections import Counter
from pydoc_data.topics import topics
from random import Random

from methylgrid.llm.inputs import read_corpus_table
from methylgrid.llm.quality import QualityRules, assess_quality, filter_by_quality
from methylgrid.llm.queries import compression_quality
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    documents,
    physical_plan,
    generate_text,
    read_corpus_rows,
    split_words,
)


def naive_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def random_base64_text(size: int) -> str:
    return base64.encodebytes(Random(size).randbytes(size)).decode()


def make_numbered_lines(n_lines: int) -> str:
    """Return repetitive text that contains no duplicate word 8-grams."""
    return "\n".join(f"temperature measurement unavailable {i}" for i in range(n_lines))


def test_metrics_match_naive_implementation(spark, corpus):
    report_df = compression_quality(spark, corpus)
    expected = [
        (doc_id, *naive_quality_metrics(text))
        for doc_id, text in read_corpus_rows(corpus, "doc_id", "text")
    ]
    assert_same_rows(report_df.select(report_df.columns[:7]), expected)
    assert report_df.where("kept AND base_failed OR kept != isnull(reason)").isEmpty()
    assert "Exchange" not in physical_plan(report_df)


def test_reports_rejection_reason_for_each_rule(spark):
    cases = [
        (generate_text(1, 20), None),
        (generate_text(2, 30_000), None),
        (topics["execmodel"], None),
        (generate_text(3, 19), "too_short"),
        (None, "too_short"),
        (
            f"{generate_text(4, 16)} {generate_text(5, 68)} {generate_text(4, 16)}",
            "repeated_words",
        ),
        (f"{generate_text(4, 15)} {generate_text(5, 70)} {generate_text(4, 15)}", None),
        (make_numbered_lines(300), "repetitive"),
        (random_base64_text(9_000), "incompressible"),
        (f"{random_base64_text(4_000)}{make_numbered_lines(150)}", "odd_chunks"),
    ]
    report_df = assess_quality(documents(spark, [text for text, _ in cases])).orderBy(
        "doc_id"
    )
    assert [row.reason for row in report_df.collect()] == [
        reason for _, reason in cases
    ]


def test_rejects_short_noise_and_repetition_but_accepts_chinese_text(spark):
    # The noise, the repeated words and the Chinese sentences are synthetic test data.
    def random_words(alphabet: str, size: int) -> str:
        rng = Random(size)
        return " ".join("".join(rng.choices(alphabet, k=7)) for _ in range(size // 8))

    alphabets = string.printable[:94], f"{string.ascii_letters}{string.digits}+/"
    texts = [
        random_words(alphabet, size)
        for alphabet in alphabets
        for size in (256, 512, 1_024)
    ]
    repeated_words = " ".join(
        word for word in split_words(generate_text(6, 6)) for _ in range(7)
    )
    chinese = (
        "清晨 我们 沿着 河边 散步， 看见 几位 老人 正在 钓鱼。 远处 山坡 开满 野花， 孩子 追逐 蝴蝶，"
        " 笑声 传遍 整个 村庄。 午后 突然 下雨， 大家 只好 回屋 喝茶 聊天。"
    )
    report_df = assess_quality(
        documents(spark, [*texts, f"{generate_text(7, 14)} {repeated_words}", chinese])
    )
    reasons = [row.reason for row in report_df.orderBy("doc_id").collect()]
    assert reasons == [*["incompressible"] * 6, "repetitive", None]


def test_compression_ratio_thresholds_depend_on_length(spark):
    rules = QualityRules(
        bands=((1_000, 0.0, 1.0), (8_000, 0.0, 0.7)), max_odd_chunk_share=1
    )
    report_df = assess_quality(
        documents(spark, [random_base64_text(1_500), random_base64_text(9_000)]), rules
    )
    short_doc, long_doc = report_df.orderBy("doc_id").collect()
    assert (
        short_doc.kept
        and not long_doc.kept
        and short_doc.compression_ratio > long_doc.compression_ratio
    )


def test_filter_preserves_schema_and_row_values(spark, corpus):
    docs_df = read_corpus_table(spark, corpus, "documents")
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.schema == docs_df.schema and Counter(
        collect_tuples(filtered_df)
    ) <= Counter(read_corpus_rows(corpus))
    passed_ids_df = assess_quality(docs_df).where("kept").select("doc_id")
    assert_same_rows(filtered_df.select("doc_id"), collect_tuples(passed_ids_df))


def test_documents_labelled_high_quality_are_within_bands(spark, realistic):
    high_quality_df = read_corpus_table(spark, realistic, "labels").where("quality = 1")
    report_df = (
        compression_quality(spark, realistic)
        .join(high_quality_df, "doc_id")
        .where("NOT base_failed")
    )
    assert report_df.count() > 100 and report_df.where("NOT kept").isEmpty()
