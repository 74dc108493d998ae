"""Test that the parallel schedule is fair and matches sequential earliest deadline first."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from methylgrid.llm import deadlines
from methylgrid.llm.inputs import read_corpus_table
from methylgrid.llm.mixing import (
    OTHER_SOURCES,
    mix_sources,
    schedule_sources,
    compute_temperature_weights,
)
from methylgrid.llm.queries import source_mix_schedule
from methylgrid.runtime import BROADCAST_BYTES_KEY, materialize_table
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import documents, physical_plan, read_corpus_rows


def make_source_documents(spark, sizes: dict, partitions: int = 3):
    sources = Counter(sizes).elements()
    return documents(
        spark, [(i, "", source) for i, source in enumerate(sources)], partitions
    )


def earliest_deadline_first(shares: dict[str, Fraction], n_slots: int) -> list[tuple]:
    block_counts, schedule = Counter(), []
    for slot in range(n_slots):
        windows = [
            (
                math.ceil((block_counts[source] + 1) / share),
                source,
                math.floor(block_counts[source] / share),
            )
            for source, share in shares.items()
        ]
        deadline, source, release = min(
            window for window in windows if window[2] <= slot
        )
        schedule.append((source, block_counts[source], release, deadline, slot))
        block_counts[source] += 1
    return schedule


@pytest.mark.parametrize("quotas", [[7, 2, 1], [11, 1, 1, 1, 1, 1, 1], [5, 5, 3], [1]])
def test_blocks_follow_earliest_deadline_first(spark, many_slices, quotas):
    weights = {f"s{i}": quota for i, quota in enumerate(quotas)}
    shares = {source: Fraction(quota, sum(quotas)) for source, quota in weights.items()}
    docs_df = make_source_documents(
        spark, {source: 12 * quota for source, quota in weights.items()}
    )
    schedule_df = schedule_sources(docs_df, weights, block_size=3)
    rows = schedule_df.orderBy("position").collect()
    assert [row.position for row in rows if row.in_mix] == list(range(12 * sum(quotas)))
    blocks = [
        (row.source, row.block, row.release, row.deadline, row.slot)
        for row in rows[::3]
    ]
    assert blocks == earliest_deadline_first(shares, len(blocks))
    for length in range(len(blocks) + 1):
        block_counts = Counter(block[0] for block in blocks[:length])
        assert all(
            abs(block_counts[source] - share * length) < 1
            for source, share in shares.items()
        )


def test_mix_ends_when_first_major_source_is_exhausted(spark):
    docs_df = make_source_documents(
        spark, {"hot": 300, "rare": 40, "tiny": 1, "unlisted": 5, "off": 5}
    )
    weights = {"hot": 2, "rare": 1, "tiny": 1, "absent": 1, "off": 0}
    mixed_df = mix_sources(docs_df, weights, block_size=1)
    assert Counter(row.source for row in mixed_df.collect()) == {
        "hot": 82,
        "rare": 40,
        "tiny": 1,
    }
    unscheduled_df = schedule_sources(docs_df, weights).where(
        "slot IS NULL AND NOT in_mix"
    )
    assert Counter(row.source for row in unscheduled_df.collect()) == {
        "unlisted": 5,
        "off": 5,
    }


def test_small_and_null_sources_get_individual_weights(spark):
    blogs = {f"blog{i}": 1 for i in range(16)}
    docs_df = make_source_documents(spark, {"a": 64, None: 25, **blogs})
    assert dict(collect_tuples(compute_temperature_weights(docs_df))) == {
        "a": 8,
        None: 5,
        **blogs,
    }


def test_unlisted_and_null_sources_share_other_sources_weight(spark):
    docs_df = make_source_documents(spark, {"a": 8, None: 2, "b": 1, "c": 1})
    rows = schedule_sources(docs_df, {"a": 2, OTHER_SOURCES: 1}, block_size=1).collect()
    assert sorted(row.slot for row in rows if row.in_mix and row.source != "a") == [
        2,
        5,
        8,
        11,
    ]


def test_dominant_source_is_downsampled_among_many_small_sources(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(deadlines, "LOCAL_BITS", 10)
    sizes = {"hot": 1_000, **{f"blog{i}": 1 + 2 * (i % 2) for i in range(1_000)}}
    total_weight = math.fsum(map(math.sqrt, sizes.values()))
    docs_df = make_source_documents(spark, sizes)
    rows = schedule_sources(
        docs_df, compute_temperature_weights(docs_df), block_size=1
    ).collect()
    assert len({row.slot for row in rows}) == len(rows) == 3_000
    for row in rows:
        share = math.sqrt(sizes[row.source]) / total_weight
        assert row.weight == pytest.approx(share) and row.block < sizes[row.source]
        assert (
            math.floor(row.block / share)
            <= row.slot
            < math.ceil((row.block + 1) / share)
        )
    n_hot = sum(row.in_mix for row in rows if row.source == "hot")
    n_slots = 1 + max(row.slot for row in rows if row.in_mix)
    assert (
        n_slots > total_weight
        and abs(n_hot - n_slots * math.sqrt(1_000) / total_weight) < 1
    )


def test_mix_matches_requested_weights_over_thousands_of_slots(spark):
    weights = {"hot": "0.1396", "rare": "0.0001", "rest": "0.8603"}
    shares = {source: Fraction(weight) for source, weight in weights.items()}
    docs_df = make_source_documents(spark, {"hot": 1_000, "rare": 10, "rest": 6_500})
    schedule_df = schedule_sources(
        docs_df, {s: float(w) for s, w in weights.items()}, block_size=1
    )
    rows = schedule_df.where("in_mix").orderBy("slot").collect()
    block_counts = Counter()
    for length, row in enumerate(rows, 1):
        block_counts[row.source] += 1
        assert math.isclose(row.weight, shares[row.source])
        assert all(
            abs(block_counts[source] - share * length) < 1
            for source, share in shares.items()
        )
    blocks = [
        (row.source, row.block, row.release, row.deadline, row.slot) for row in rows
    ]
    assert len(blocks) > 7_000 and blocks == earliest_deadline_first(
        shares, len(blocks)
    )


def test_order_depends_on_seed_not_partitioning(spark, configure):
    def collect_mix(partitions: int, seed: int) -> list[tuple]:
        configure("spark.sql.shuffle.partitions", str(partitions))
        docs_df = make_source_documents(spark, {"a": 200, "b": 100}, partitions)
        return collect_tuples(mix_sources(docs_df, {"a": 2, "b": 1}, seed=seed))

    assert collect_mix(1, seed=0) == collect_mix(7, seed=0) != collect_mix(7, seed=1)


def test_every_row_is_scheduled_between_release_and_deadline(spark, corpus):
    schedule_df = source_mix_schedule(spark, corpus)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", physical_plan(schedule_df)
    )
    rows = schedule_df.orderBy("position").collect()
    assert_same_rows(
        [row[:2] for row in rows], read_corpus_rows(corpus, "doc_id", "source")
    )
    assert len({row.position for row in rows}) == len(rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)

    docs_df = read_corpus_table(spark, corpus, "documents")
    mixed_rows = collect_tuples(
        mix_sources(docs_df, compute_temperature_weights(docs_df))
    )
    assert [row[0] for row in mixed_rows] == [row.doc_id for row in rows if row.in_mix]
    assert Counter(mixed_rows) <= Counter(read_corpus_rows(corpus))


def test_texts_are_shuffled_once_into_balanced_partitions(spark, many_slices):
    docs_df = materialize_table(
        make_source_documents(spark, {"hot": 1_500, "rare": 200})
    )
    mixed_df = mix_sources(docs_df, {"hot": 4, "rare": 1}, block_size=1)
    plan = physical_plan(mixed_df)
    assert len(re.findall(r"\bExchange", plan)) == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )
    partition_sizes = Counter(collect_tuples(mixed_df.select(F.spark_partition_id())))
    assert (
        len(partition_sizes) == 5
        and max(partition_sizes.values()) - min(partition_sizes.values()) <= 1
    )


@pytest.mark.parametrize(("copies", "budget"), [(1, "99999"), (1, "0"), (7, "99999")])
def test_part_files_sorted_by_name_preserve_schedule_order(
    spark, many_slices, configure, tmp_path, copies, budget
):
    configure(BROADCAST_BYTES_KEY, budget)
    docs_df = documents(spark, [(i, "", "aabac"[i % 5]) for i in range(200)] * copies)
    weights = {"a": 1, "b": 2, "c": 1}
    mix_sources(docs_df, weights, block_size=3).write.parquet(str(tmp_path / "mix"))
    parts = [pq.read_table(path) for path in sorted((tmp_path / "mix").glob("part-*"))]
    schedule_df = (
        schedule_sources(docs_df, weights, block_size=3)
        .where("in_mix")
        .orderBy("position")
    )
    written_ids = [doc_id for part in parts for doc_id in part["doc_id"].to_pylist()]
    assert len(parts) == 5 and written_ids == [
        row.doc_id for row in schedule_df.collect()
    ]


@pytest.mark.parametrize("weight", [-1, math.nan, math.inf])
def test_rejects_negative_and_non_finite_weights(spark, weight):
    with pytest.raises(ValueError, match="weights"):
        schedule_sources(make_source_documents(spark, {"a": 1}), {"a": weight})
