"""Join helpers that avoid shuffling long texts and hot keys whenever broadcasting is safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.runtime import broadcast_budget, materialize_table

MAX_HOT_KEYS = 1 << 15
# Estimated size of a row with a few numeric columns in a broadcast hash table.
_ROW_BYTES = 96


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it fits the budget, else a sort-merge join.

    ``extra_bytes`` is the per-row size of any array and string columns.
    """
    materialized = materialize_table(df)
    estimated_bytes = (
        materialized.agg(F.sum(F.lit(_ROW_BYTES) + extra_bytes)).first()[0] or 0
    )
    can_broadcast = estimated_bytes <= broadcast_budget(df.sparkSession)
    return materialized.hint("broadcast" if can_broadcast else "merge")


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, using null-safe equality."""
    return _filter_by_id(docs, ids, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents that :func:`semi_join_ids` excludes."""
    return _filter_by_id(docs, ids, "left_anti")


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    distinct_ids = broadcast_if_small(ids.select("doc_id").distinct())
    return docs.join(
        distinct_ids, docs["doc_id"].eqNullSafe(distinct_ids["doc_id"]), how
    )


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Inner-join a possibly skewed ``df`` to a materialized ``lookup`` with one small row per key.

    ``count`` names the ``lookup`` column holding the number of rows with each key. Keys with more
    than ``1 / MAX_HOT_KEYS`` of all rows are broadcast, so there are always fewer than
    ``MAX_HOT_KEYS`` of them. Only rows with the remaining keys are shuffled.
    """
    total_rows = lookup.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) > total_rows // MAX_HOT_KEYS
    hot_lookup = F.broadcast(lookup.where(is_hot))
    cold_matches = df.join(hot_lookup, list(keys), "left_anti").join(
        lookup.where(~is_hot), list(keys)
    )
    return df.join(hot_lookup, list(keys)).unionByName(cold_matches)
