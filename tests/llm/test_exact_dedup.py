"""Test that tree-merge deduplication keeps the same rows as a plain group-by on text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from methylgrid.llm import exact_dedup, sql
from methylgrid.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from methylgrid.llm.inputs import read_corpus_table
from methylgrid.llm.queries import exact_copy_groups
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    physical_plan,
    read_corpus_rows,
    split_words,
)


def test_duplicate_groups_match_sql(spark, corpus):
    assert_matches_sql(exact_copy_groups(spark, corpus), corpus, sql.EXACT_COPY_GROUPS)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, corpus):
    def rank_key(row: tuple) -> tuple:
        return -len(row[1] or ""), row[0] is None, row[0] or 0

    rows_worst_first = sorted(read_corpus_rows(corpus), key=rank_key, reverse=True)
    best_row_by_text = {"".join(split_words(row[1])): row for row in rows_worst_first}
    docs_df = read_corpus_table(spark, corpus, "documents")
    assert_same_rows(drop_exact_duplicates(docs_df), best_row_by_text.values())


@pytest.mark.parametrize("fan_in", [2, 3])
def test_deep_merge_tree_finds_duplicates_across_runs(spark, many_slices, fan_in):
    docs_df = documents(
        spark, ["same" if i % 3 == 1 else f"t{i}" for i in range(90)], 11
    )
    result_df = find_exact_duplicates(docs_df, fan_in=fan_in).drop("text_sha256")
    expected = [
        (i, 1, 30, i == 1) if i % 3 == 1 else (i, i, 1, True) for i in range(90)
    ]
    assert_same_rows(result_df, expected)


def test_every_merge_level_uses_sort_aggregate(spark):
    entries_df = spark.range(8).selectExpr(
        "id digest", "id + 1 witness", "id run", "struct(id) own"
    )
    plan = physical_plan(exact_dedup._merge_runs(entries_df.repartition(2), 2))
    assert (
        plan.count("Exchange hashpartitioning") == 3
        and plan.count("SortAggregate") == 6
    )


def test_distinct_texts_are_kept_when_both_checksums_collide(spark, monkeypatch):
    original_witness = exact_dedup._witness
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: F.lit(b"same"))
    monkeypatch.setattr(
        exact_dedup,
        "_witness",
        lambda text, seed: original_witness(text, seed) if seed else F.lit(0),
    )
    result_df = find_exact_duplicates(documents(spark, ["a", "b", "a", "c"]))
    assert_same_rows(
        result_df.select("doc_id", "keep_id"), [(0, 0), (1, 1), (2, 0), (3, 3)]
    )
