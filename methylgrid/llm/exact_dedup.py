"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is a run of digests. At each level of a binomial tree, ``fan_in`` runs are
merged in digest order into the lowest-numbered run, keeping only the highest-priority row per
digest. Merged runs are partitioned by digest, so the root is as parallel as the leaves. After the
first level, a merge sees each text at most once per input run, however many duplicates it has.

Rows are merged only if an independent checksum (``witness``) also matches. Finally, the texts in
each group are compared directly, so even a collision in both hashes cannot drop a document.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.llm.inputs import WHITE_SPACE, text_or_empty
from methylgrid.llm.joins import join_skewed, semi_join_ids, anti_join_ids
from methylgrid.runtime import materialize_table

FAN_IN = 16
_DEDUP_KEY = ["digest", "witness"]

Normaliser = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space, fan_in: int = FAN_IN
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared and hashed after applying ``normalise``. Each duplicate group keeps the row
    with the most code points, breaking ties by smallest ID with nulls last. Exactly one row per
    group is marked ``kept``, even if rows are identical. Null, empty and blank texts form one
    group. Long texts are compared in full, empty input returns no rows, and extra columns are
    ignored.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs.")
    for seed in count():
        entries = materialize_table(
            _add_dedup_keys(docs, normalise, seed).select(
                *_DEDUP_KEY,
                F.spark_partition_id().alias("run"),
                F.struct(
                    "merit.*", F.monotonically_increasing_id().alias("row_no")
                ).alias("own"),
            )
        )
        root_run = materialize_table(_merge_runs(entries, fan_in))
        dedup_results = join_skewed(entries, root_run, _DEDUP_KEY, "group_size").select(
            "own.doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("own.row_no") == F.col("best.row_no")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
        if _is_collision_free(
            _add_dedup_keys(
                semi_join_ids(docs, dedup_results.where("group_size > 1")),
                normalise,
                seed,
            )
        ):
            return dedup_results


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    dedup_results = find_exact_duplicates(docs, normalise, fan_in)
    dropped = dedup_results.where("NOT kept")
    remaining = anti_join_ids(docs, dropped)
    # An ID shared by a kept row and a dropped row is ambiguous, so match on the text digest too.
    ambiguous = semi_join_ids(dedup_results.where("kept"), dropped)
    if ambiguous.isEmpty():
        return remaining
    candidates = semi_join_ids(docs, ambiguous).select(
        F.struct("*").alias("row"),
        F.lower(F.hex(_digest(normalise(text_or_empty())))).alias("own_sha256"),
        _keep_priority().alias("merit"),
    )
    join_condition = F.col("merit.doc_id").eqNullSafe(F.col("keep_id")) & F.expr(
        "own_sha256 = text_sha256"
    )
    grouped = candidates.join(ambiguous, join_condition, "left_semi").groupBy(
        "own_sha256", "merit.doc_id"
    )
    return remaining.union(
        grouped.agg(F.min_by("row", "merit").alias("row")).select("row.*")
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _witness(text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), text)


def _keep_priority() -> Column:
    """Return a sort key that ranks the row to keep first: longest text, then smallest ID."""
    return F.struct(
        (-F.length(text_or_empty())).alias("brevity"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
    )


def _add_dedup_keys(docs: DataFrame, normalise: Normaliser, seed: int) -> DataFrame:
    normalised = docs.select(
        _keep_priority().alias("merit"), normalise(text_or_empty()).alias("text")
    )
    text = F.col("text")
    return normalised.withColumns(
        {"digest": _digest(text), "witness": _witness(text, seed)}
    )


def _merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Merge all runs into the root run, returning each key's ``best`` row and ``group_size``."""
    max_run_id = entries.agg(F.max("run")).first()[0] or 0
    runs = entries.select(
        *_DEDUP_KEY, "run", F.col("own").alias("best"), F.lit(1).alias("group_size")
    )
    for level in count(1):
        span = fan_in**level
        target_run = (F.col("run") - F.col("run") % span).alias("run")
        # Spark computes min over structs with a sort-based aggregation, which performs the merge.
        runs = runs.groupBy(*_DEDUP_KEY, target_run).agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        )
        if span > max_run_id:
            return runs.drop("run")


def _is_collision_free(keyed_docs: DataFrame) -> bool:
    groups = keyed_docs.groupBy(*_DEDUP_KEY).agg(
        (F.min("text") != F.max("text")).alias("collides")
    )
    return groups.where("collides").count() == 0
