"""Test that sketch-based line deduplication removes the same lines as exact counting."""

from __future__ import annotations

from pyspark.sql import functions as F

from methylgrid.llm import sql
from methylgrid.llm.inputs import read_corpus_table
from methylgrid.llm.line_dedup import remove_boilerplate
from methylgrid.llm.queries import texts_without_boilerplate
from methylgrid.runtime import BROADCAST_BYTES_KEY
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import assert_matches_sql, documents


def test_cleaned_texts_match_sql(spark, corpus):
    cleaned_df = texts_without_boilerplate(spark, corpus)
    assert_matches_sql(cleaned_df, corpus, sql.TEXTS_WITHOUT_BOILERPLATE)


def test_threshold_counts_distinct_sites_not_occurrences(spark, configure):
    configure(BROADCAST_BYTES_KEY, "0")
    rows = [(i, "menu\nmenu\nown", "a") for i in range(9)]
    rows += [
        (10, "x\n legal \r\n\ny", "a"),
        (11, "legal", "b"),
        (12, "legal\nz\nlegal", "c"),
    ]
    rows += [(13, "legal\npair", None), (14, "pair", "a"), (15, "pair", "b")]
    cleaned_df = remove_boilerplate(documents(spark, rows), min_sites=3).where(
        "n_removed_lines > 0"
    )
    expected = [
        (10, "x\n\ny", 4, 1),
        (11, "", 1, 1),
        (12, "z", 3, 2),
        (13, "pair", 2, 1),
    ]
    assert_same_rows(cleaned_df.drop("source"), expected)


def test_falls_back_to_exact_counts_when_sketches_are_inconclusive(spark):
    site_counts = [20, *range(290, 311), 1_500]
    lines = [
        [f"on {n}" for n in site_counts if (i + 37 * n) % 1_500 < n]
        for i in range(1_500)
    ]
    texts = map("\n".join, lines)
    cleaned_df = remove_boilerplate(
        documents(spark, texts), F.col("doc_id"), 300, sketch_bits=6
    )
    remaining_lines = {
        line
        for (text,) in collect_tuples(cleaned_df.select("text"))
        for line in text.splitlines()
    }
    assert remaining_lines == {f"on {n}" for n in site_counts if n < 300}


def test_other_columns_pass_through_unchanged(spark, odd_corpus):
    docs_df = read_corpus_table(spark, odd_corpus, "documents")
    passthrough_df = remove_boilerplate(docs_df).drop(
        "text", "n_lines", "n_removed_lines"
    )
    assert_same_rows(passthrough_df, collect_tuples(docs_df.drop("text", "n_lines")))
