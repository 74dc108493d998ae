"""Assign documents to blocks so that every similar pair shares at least one block.

Blocking uses prefix filtering (Bayardo et al. 2007). With n-grams ordered from rare to frequent,
if two sets have similarity ``t``, the suffix starting at their first common n-gram holds at least
a fraction ``t`` of each set. Every n-gram early enough to leave such a suffix assigns its document
to a block. The block key is the n-gram's leader: the smallest id of the documents containing it.
Near-duplicates share leaders, so a document belongs to very few blocks, and one with mostly unique
text belongs to none.

The result is exact for any ordering and choice of leaders that depend only on the n-gram. N-grams
are therefore counted by truncated hash, where collisions only add a few false candidates. The
frequencies of hot n-grams are estimated, which lets their postings be spread across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from methylgrid.llm.arrays import (
    split_batches_by_bytes,
    lengths_to_offsets,
    to_list_array,
    find_run_offsets,
    segment_sums,
)
from methylgrid.llm.inputs import get_shuffle_partitions
from methylgrid.llm.jaccard.shingles import build_shingle_sets
from methylgrid.llm.words import assign_buckets

# Target number of incidence matrix entries per bucket. A task counts one bucket at a time.
BUCKET_ENTRIES = 1 << 21
# An n-gram is hot if its document frequency exceeds HOT_IN_CORPUS, counting only the batches in
# which at least MIN_HOT_BATCH_FREQUENCY documents contain it.
MIN_HOT_BATCH_FREQUENCY = 8
HOT_IN_CORPUS = 1 << 10
MAX_HOT_GRAMS = 1 << 20
# Non-negative keys are truncated n-gram hashes; negative keys encode an index into the hot n-grams.
_KEY_MASK = np.uint64((1 << 31) - 1)
_PROFILE_SCHEMA = (
    "documents array<struct<doc_id: long, n_shingles: long, digest: binary>>,"
    " common array<struct<gram: long, frequency: long, leader: long>>"
)
_POSTINGS_SCHEMA = "bucket long, key array<int>, doc_id array<long>"
_SHARED_GRAMS_SCHEMA = "bucket long, doc_id array<long>, frequency array<long>, leader array<long>, grams array<long>"


def profile_batches(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per batch with each shingle set's size and digest, and ``common`` n-grams."""

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingle_sets = build_shingle_sets(batch["text"], width)
            documents = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": shingle_sets.digests(),
                }
            )
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), shingle_sets.sizes)
            common_grams = _find_common_grams(shingle_sets.keys.view(np.int64), doc_ids)
            yield pa.record_batch(
                {
                    "documents": _to_single_list(documents),
                    "common": _to_single_list(common_grams),
                }
            )

    return texts.mapInArrow(profile_partition, _PROFILE_SCHEMA)


def assign_blocks(
    texts: DataFrame,
    profiles: DataFrame,
    shingle_sets: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return each row of ``shingle_sets`` once for every ``block`` it belongs to.

    ``shingle_sets`` must have ``doc_id`` and ``n_shingles`` columns.
    """
    n_entries = (
        profiles.select(F.inline("documents")).agg(F.sum("n_shingles")).first()[0] or 0
    )
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession), -(-n_entries // BUCKET_ENTRIES)
    )
    hot_grams = texts.sparkSession.sparkContext.broadcast(
        _find_hot_grams(profiles, n_entries)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield _build_postings(batch, width, hot_grams.value, n_buckets)

    def count_bucket(bucket: pa.Table) -> pa.Table:
        return _count_shared_grams(bucket, hot_grams.value, n_buckets)

    shared_grams = _group_by_bucket(
        texts.mapInArrow(emit_postings, _POSTINGS_SCHEMA), n_buckets
    ).applyInArrow(count_bucket, _SHARED_GRAMS_SCHEMA)
    candidates = _group_by_bucket(shared_grams, n_buckets).applyInArrow(
        lambda bucket: _find_candidate_blocks(bucket, threshold),
        "doc_id long, block long, to_go long",
    )
    is_in_prefix = (
        F.col("to_go") * threshold.denominator
        >= F.col("n_shingles") * threshold.numerator
    )
    return shingle_sets.join(candidates, "doc_id").where(is_in_prefix).drop("to_go")


def _find_common_grams(grams: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
    unique_grams, counts = np.unique(grams, return_counts=True)
    is_common = counts >= MIN_HOT_BATCH_FREQUENCY
    indices = _index_in(grams, unique_grams[is_common])
    leaders = _min_by_group(
        doc_ids[indices >= 0], indices[indices >= 0], is_common.sum()
    )
    return pa.record_batch(
        {
            "gram": unique_grams[is_common],
            "frequency": counts[is_common],
            "leader": leaders,
        }
    )


def _find_hot_grams(profiles: DataFrame, n_entries: int) -> pa.Table:
    """Collect the hot n-grams with their estimated frequencies and leaders.

    Each must account for more than ``1 / MAX_HOT_GRAMS`` of the entries, which bounds their number.
    """
    return (
        profiles.select(F.inline("common"))
        .groupBy("gram")
        .agg(F.sum("frequency").alias("frequency"), F.min("leader").alias("leader"))
        .where(F.col("frequency") > max(HOT_IN_CORPUS, n_entries // MAX_HOT_GRAMS))
        .toArrow()
        .combine_chunks()
    )


def _build_postings(
    batch: pa.RecordBatch, width: int, hot: pa.Table, n_buckets: int
) -> pa.RecordBatch:
    """Build the batch's postings, bucketed by n-gram, or by document if the n-gram is hot."""
    shingle_sets = build_shingle_sets(batch["text"], width)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), shingle_sets.sizes)
    hot_indices = _index_in(shingle_sets.keys.view(np.int64), hot["gram"])
    is_hot = hot_indices >= 0
    buckets = assign_buckets(
        np.where(is_hot, doc_ids.view(np.uint64), shingle_sets.keys), n_buckets
    )
    keys = np.where(
        is_hot, ~hot_indices, (shingle_sets.keys & _KEY_MASK).astype(np.int32)
    )
    return _pack_by_bucket(buckets, key=keys, doc_id=doc_ids)


def _count_shared_grams(bucket: pa.Table, hot: pa.Table, n_buckets: int) -> pa.Table:
    """Count the n-grams each document shares with others, grouped by frequency and leader."""
    encoded = pa.array(_unpack_column(bucket, "key")).dictionary_encode()
    doc_ids = _unpack_column(bucket, "doc_id")
    keys = encoded.dictionary.to_numpy()
    key_indices = encoded.indices.to_numpy()
    frequencies = np.bincount(key_indices)
    leaders = _min_by_group(doc_ids, key_indices, len(keys))
    is_hot = keys < 0
    frequencies[is_hot] = hot["frequency"].to_numpy()[~keys[is_hot]]
    leaders[is_hot] = hot["leader"].to_numpy()[~keys[is_hot]]

    is_shared = frequencies[key_indices] > 1
    key_indices = key_indices[is_shared]
    group_keys = {
        "doc_id": doc_ids[is_shared],
        "frequency": frequencies[key_indices],
        "leader": leaders[key_indices],
    }
    counts = (
        pa.table(group_keys)
        .group_by(group_keys, use_threads=False)
        .aggregate([([], "count_all")])
    )
    group_keys = {name: counts[name].to_numpy() for name in group_keys}
    buckets = assign_buckets(group_keys["doc_id"], n_buckets)
    return pa.table(
        _pack_by_bucket(buckets, **group_keys, grams=counts["count_all"].to_numpy())
    )


def _find_candidate_blocks(bucket: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the candidate blocks of each document.

    ``to_go`` is the size of the suffix starting at the document's rarest n-gram in that block.
    """
    columns = [
        _unpack_column(bucket, name) for name in ("leader", "frequency", "doc_id")
    ]
    order = np.lexsort(columns)
    group_offsets = find_run_offsets(*(column[order] for column in columns))
    leaders, _, doc_ids = (column[order[group_offsets[:-1]]] for column in columns)
    gram_offsets = lengths_to_offsets(
        segment_sums(_unpack_column(bucket, "grams")[order], group_offsets)
    )

    doc_offsets = find_run_offsets(doc_ids)
    suffix_sizes = (
        np.repeat(gram_offsets[doc_offsets[1:]], np.diff(doc_offsets))
        - gram_offsets[:-1]
    )
    n_shared = np.repeat(suffix_sizes[doc_offsets[:-1]], np.diff(doc_offsets))
    candidates = pa.table({"doc_id": doc_ids, "block": leaders, "to_go": suffix_sizes})
    candidates = candidates.filter(
        suffix_sizes * threshold.denominator >= n_shared * threshold.numerator
    )
    longest_suffixes = candidates.group_by(
        ["doc_id", "block"], use_threads=False
    ).aggregate([("to_go", "max")])
    return longest_suffixes.rename_columns({"to_go_max": "to_go"})


def _index_in(
    values: np.ndarray, value_set: np.ndarray | pa.ChunkedArray
) -> np.ndarray:
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def _min_by_group(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    minimums = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums


def _to_single_list(batch: pa.RecordBatch) -> pa.ListArray:
    return to_list_array(batch.to_struct_array(), np.array([0, len(batch)]))


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row of arrays per bucket, far cheaper to shuffle than a row each."""
    order = np.argsort(buckets, kind="stable")
    offsets = find_run_offsets(buckets[order])
    list_arrays = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int64), **list_arrays}
    )


def _unpack_column(bucket: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(bucket[name]).to_numpy()


def _group_by_bucket(packed: DataFrame, n_buckets: int) -> GroupedData:
    df = packed.withColumn("bucket", F.col("bucket").cast("int"))
    return df.repartitionById(n_buckets, "bucket").groupBy("bucket")
