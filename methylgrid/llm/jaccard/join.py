"""Cluster documents by the Jaccard similarity of their word n-grams, with no false negatives.

1. Documents with identical shingle sets are deduplicated to one representative.
2. :mod:`~methylgrid.llm.jaccard.blocking` groups potentially similar representatives into blocks.
3. Each block is split into slices, and each pair of slices is a tile of the sparse matrix product.
   A tile emits each document's link count and the smallest id it is connected to, so pairs are
   never materialized as rows.
4. Trees that share a document are merged into connected components.

Counting links requires every tile of a block, which is quadratic for a large near-duplicate
cluster. When only components are needed, tiles whose documents are already connected can be
skipped, so most of such a cluster is compared with only a few pivots.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.clustering.components import connected_components
from methylgrid.llm.arrays import lengths_to_offsets, find_run_offsets
from methylgrid.llm.inputs import select_id_and_text, get_shuffle_partitions
from methylgrid.llm.jaccard.blocking import assign_blocks, profile_batches
from methylgrid.llm.jaccard.product import (
    label_components,
    count_overlaps,
    find_similar_pairs,
)
from methylgrid.llm.jaccard.shingles import ShingleSets, build_shingle_sets
from methylgrid.llm.joins import (
    join_skewed,
    broadcast_if_small,
    semi_join_ids,
    anti_join_ids,
)
from methylgrid.runtime import materialize_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Approximate limits on the number of documents and n-grams in one slice of a block.
SLICE_DOCUMENTS = 1 << 10
SLICE_SHINGLES = 1 << 19
_MIN_SLICE_SIZE = 64
# Above this block size, the savings from pivots outweigh the cost of a second pass over the texts.
PIVOTED_BLOCK = 1 << 13
PIVOTS = 1 << 8
_TILE_KEY = ["block", "low", "high"]


def find_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    A document's shingle set is its distinct n-grams of ``width`` words, after ASCII lowercasing. A
    shorter text has a single shingle of all its words. Two documents are linked if the Jaccard
    similarity of their sets is at least ``min_similarity``. ``component_id`` is the smallest id in
    the connected component.

    Null or blank texts have an empty set and no links, and long texts are not truncated. Rows that
    share an id are treated as one document with the lexicographically greatest text, and all get
    the same result. Rows with a null id are never linked and get null results. Empty input returns
    no rows, and extra columns are ignored.
    """
    if width < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "Shingles need a word or more, and the similarity must lie in (0, 1]."
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    texts = _deduplicate_by_id(docs)
    profiles = materialize_table(profile_batches(texts, width))
    documents = profiles.select(F.inline("documents"))
    unique_sets = materialize_table(
        documents.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    members = assign_blocks(
        texts, profiles, unique_sets.drop("digest"), width, threshold
    )
    members = materialize_table(members)
    compare = partial(_compare_block_members, texts, width, threshold)
    forests = (
        compare(members, F.lit(True))
        if count_links
        else _build_spanning_forests(members, compare)
    )
    unique_sets = materialize_table(
        unique_sets.join(_merge_forests(forests), "doc_id", "left").select(
            "digest",
            "copies",
            F.coalesce("component", "doc_id").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    is_blank = F.col("n_shingles") == 0
    doc_results = join_skewed(documents, unique_sets, ["digest"], "copies").select(
        "doc_id",
        "n_shingles",
        F.when(is_blank, F.col("doc_id"))
        .otherwise(F.col("component"))
        .alias("component_id"),
        F.when(is_blank, 0).otherwise(F.col("links")).alias("n_links"),
    )
    result = select_id_and_text(docs).drop("text").join(doc_results, "doc_id", "left")
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Keep the original rows of the lowest id in each :func:`find_near_duplicates` component."""
    components = find_near_duplicates(docs, width, min_similarity, count_links=False)
    return anti_join_ids(docs, components.where("doc_id != component_id"))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    texts = select_id_and_text(docs).dropna()
    duplicate_ids = texts.groupBy("doc_id").count().where("count > 1")
    if duplicate_ids.count() == 0:
        return texts
    deduplicated = (
        semi_join_ids(texts, duplicate_ids)
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return anti_join_ids(texts, duplicate_ids).unionByName(deduplicated)


def _build_spanning_forests(
    members: DataFrame, compare: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    """Build forests with the same components as the full product, without finding every link."""
    block_sizes = materialize_table(members.groupBy("block").count())
    members = join_skewed(members, block_sizes, ["block"], "count")
    is_large = F.col("count") > PIVOTED_BLOCK
    forests = compare(members, ~is_large | (F.pmod(F.hash("doc_id"), "count") < PIVOTS))
    if block_sizes.where(is_large).isEmpty():
        return forests
    labeled_members = materialize_table(
        members.where(is_large).join(_merge_forests(forests), "doc_id", "left")
    )
    largest_components = materialize_table(
        labeled_members.groupBy("block", "count", "component")
        .agg(F.count("component").alias("size"))
        .groupBy("block", "count")
        .agg(F.max_by("component", "size").alias("largest"))
    )
    labeled_members = join_skewed(
        labeled_members.drop("count"), largest_components, ["block"], "count"
    )
    return forests.union(
        compare(labeled_members, F.expr("component IS NULL OR component != largest"))
    )


def _compare_block_members(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    members: DataFrame,
    is_probe: Column,
) -> DataFrame:
    """Return the ``root`` and ``links`` count of each ``doc_id`` for every tile where it has links.

    Members matching ``is_probe`` fill a block's first slices and are compared with all its members.
    The remaining, non-probe members are not compared with each other.
    """
    blocks = _slice_blocks(members, is_probe)
    doc_hash = F.xxhash64("doc_id")
    n_probe_slices = F.ceil("open_load")
    n_other_slices = F.ceil("closed_load")
    slice_id = F.when(is_probe, F.pmod(doc_hash, n_probe_slices)).otherwise(
        n_probe_slices + F.pmod(doc_hash, n_other_slices)
    )
    n_paired_slices = F.when(is_probe, n_probe_slices + n_other_slices).otherwise(
        n_probe_slices
    )
    assignment = F.struct(
        "block", slice_id.alias("slice"), n_paired_slices.alias("partners")
    )
    slice_assignments = broadcast_if_small(
        join_skewed(members, blocks, ["block"], "members")
        .where(n_paired_slices > 0)
        .groupBy("doc_id", "copies")
        .agg(F.sort_array(F.collect_list(assignment)).alias("seats")),
        extra_bytes=48 * F.size("seats"),
    )
    tiles = (
        texts.join(slice_assignments, "doc_id")
        .select("*", F.posexplode("seats").alias("seat_no", "seat"))
        .select(
            "doc_id",
            "text",
            "copies",
            "seat.block",
            "seat.slice",
            F.slice("seats.block", 1, "seat_no").alias("earlier_blocks"),
            F.explode(F.sequence(F.lit(0), F.col("seat.partners") - 1)).alias(
                "partner"
            ),
        )
        .withColumns(
            {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
        )
    )
    # Most tiles are tiny, so batch them into about one slice of data per UDF call.
    block_load = (
        F.col("open_load") * (n_probe_slices + n_other_slices)
        + F.col("closed_load") * n_probe_slices
    )
    total_load = blocks.agg(F.sum(block_load)).first()[0] or 0
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    batch_id = F.pmod(F.hash(*_TILE_KEY), F.lit(max(n_partitions, round(total_load))))
    return materialize_table(
        tiles.withColumn("lot", batch_id)
        .repartitionById(n_partitions, "lot")
        .groupBy("lot")
        .applyInArrow(
            lambda rows: _link_tiles(rows, width, threshold),
            "doc_id long, root long, links long",
        )
    )


def _slice_blocks(members: DataFrame, is_probe: Column) -> DataFrame:
    """Return the blocks with multiple ``members`` and the number of slices those members fill.

    ``open_load`` is the fractional slice count for probe members and ``closed_load`` for the rest.
    Slices are sized so that no tile has more than one task's share of the pairs.
    """

    def size_where(condition: Column) -> Column:
        n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        return F.struct(
            F.count_if(condition).alias("documents"), n_shingles.alias("shingles")
        )

    blocks = materialize_table(
        members.groupBy("block")
        .agg(
            F.count("*").alias("members"),
            size_where(is_probe).alias("open"),
            size_where(~is_probe).alias("closed"),
        )
        .where("members > 1")
    )
    n_pairs = (
        blocks.agg(F.sum(F.col("open.documents") * (F.col("members") / 2))).first()[0]
        or 0
    )
    balanced_size = math.sqrt(n_pairs / get_shuffle_partitions(members.sparkSession))
    slice_size = min(SLICE_DOCUMENTS, max(_MIN_SLICE_SIZE, balanced_size))

    def estimate_slices(size_col: str) -> Column:
        return F.greatest(
            F.col(size_col)["documents"] / slice_size,
            F.col(size_col)["shingles"] / SLICE_SHINGLES,
        )

    return blocks.withColumns(
        {"open_load": estimate_slices("open"), "closed_load": estimate_slices("closed")}
    )


def _link_tiles(rows: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    rows = rows.sort_by([(name, "ascending") for name in (*_TILE_KEY, "doc_id")])
    doc_ids, copies, slices, blocks, low_slices, high_slices = (
        rows[name].to_numpy() for name in ("doc_id", "copies", "slice", *_TILE_KEY)
    )
    shingle_sets = build_shingle_sets(rows["text"].combine_chunks(), width)
    earlier_blocks = rows["earlier_blocks"].combine_chunks()
    earlier_blocks = ShingleSets(
        earlier_blocks.flatten().to_numpy(),
        lengths_to_offsets(earlier_blocks.value_lengths().to_numpy()),
    )

    roots = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)
    for start, stop in pairwise(
        find_run_offsets(blocks, low_slices, high_slices).tolist()
    ):
        left_rows = right_rows = tile = np.arange(start, stop)
        if low_slices[start] != high_slices[start]:
            left_rows = tile[slices[tile] == low_slices[start]]
            right_rows = tile[slices[tile] == high_slices[start]]
        src, dst = find_similar_pairs(shingle_sets, left_rows, right_rows, threshold)
        if len(src) and earlier_blocks.bounds[start] < earlier_blocks.bounds[stop]:
            # Count a pair that shares several blocks only in the first of them.
            n_shared_blocks = count_overlaps(
                earlier_blocks.take(left_rows), earlier_blocks.take(right_rows)
            )
            is_new = (
                n_shared_blocks[
                    np.searchsorted(left_rows, src), np.searchsorted(right_rows, dst)
                ]
                == 0
            )
            src, dst = src[is_new], dst[is_new]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots[tile] = start + label_components(len(tile), src - start, dst - start)
    return pa.table(
        {"doc_id": doc_ids, "root": doc_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _merge_forests(forests: DataFrame) -> DataFrame:
    """Merge per-tile forests into a ``component`` and total ``links`` per linked ``doc_id``."""
    linked_docs = materialize_table(
        forests.groupBy("doc_id").agg(
            F.min("root").alias("node"), F.sum("links").alias("links")
        )
    )
    root_edges = (
        forests.join(linked_docs, "doc_id").where("root != node").select("node", "root")
    )
    components = connected_components(root_edges.distinct().toDF("a", "b"))
    roots = materialize_table(
        linked_docs.groupBy("node").count().join(components, "node", "left")
    )
    return join_skewed(linked_docs, roots, ["node"], "count").select(
        "doc_id", F.coalesce("component", "node").alias("component"), "links"
    )
