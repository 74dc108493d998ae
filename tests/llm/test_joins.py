"""Test that broadcasts respect the size limit and that skew joins never shuffle hot-key rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from methylgrid.llm import joins
from methylgrid.llm.joins import join_skewed, semi_join_ids, anti_join_ids
from methylgrid.runtime import (
    BROADCAST_BYTES_KEY,
    create_local_table,
    materialize_table,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import physical_plan


@pytest.mark.parametrize(
    ("budget", "join"), [("0", "SortMergeJoin"), ("9999", "BroadcastHash")]
)
def test_ids_are_broadcast_only_within_size_limit(spark, configure, budget, join):
    configure(BROADCAST_BYTES_KEY, budget)
    docs_df = create_local_table(spark, [(1,), (1,), (2,), (None,)], "doc_id long")
    ids_df = create_local_table(spark, [(1,), (1,), (None,), (7,)], "doc_id long")
    assert join in physical_plan(semi_join_ids(docs_df, ids_df))
    assert_same_rows(semi_join_ids(docs_df, ids_df), [(1,), (1,), (None,)])
    assert_same_rows(anti_join_ids(docs_df, ids_df), [(2,)])


def test_skew_join_keeps_hot_key_spread_across_partitions(
    spark, configure, many_slices, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(0, 900, 1, 6).withColumn(
        "key", F.expr("if(id % 3 = 0, -1, id % 200)")
    )
    counts_df = materialize_table(skewed_df.groupBy("key").count())
    joined_df = join_skewed(skewed_df, counts_df, ["key"], "count")
    assert_same_rows(joined_df, collect_tuples(skewed_df.join(counts_df, "key")))
    key_partitions = collect_tuples(joined_df.select("key", F.spark_partition_id()))
    assert len({partition for key, partition in key_partitions if key == -1}) == 6
