"""Write a corpus as a single token id stream in grammar-compressed shards, and read it back.

The output folder contains ``shards/``, a Parquet table with one row per shard, and
``manifest.json``, which is written last. Each row lists the shard's documents and stores its
grammar as arrays of little-endian unsigned integers: 4 bytes per element for ``terminals`` and
``lengths``, and ``symbol_bytes`` for ``rules`` and ``sequence``. A shard's ``offset`` is its token
offset within its partition (``part``); the manifest records each partition's offset in the stream.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.functions.arrays import literal_array
from methylgrid.llm.arrays import (
    SLICE_BYTES,
    split_batches_by_bytes,
    lengths_to_offsets,
    split_by_size,
    to_list_array,
    unflatten_bytes,
)
from methylgrid.llm.inputs import select_id_and_text
from methylgrid.llm.tokens.encoder import TextEncoder
from methylgrid.llm.tokens.grammar import Grammar, compress
from methylgrid.runtime import arrow_batch_limit
from methylgrid.sources.files import HadoopFileSystems, escape_glob

SHARD_TOKENS = 1 << 17
# Each partition is one task. Large partitions amortize the cost of caching common words' token ids.
PART_BYTES = 256 << 20
_SHARD_SCHEMA = (
    "offset long, doc_ids array<long>, doc_lengths array<long>, symbol_bytes long,"
    " terminals binary, rules binary, lengths binary, sequence binary"
)
_STORED_SHARD_SCHEMA = f"{_SHARD_SCHEMA}, part int, first_id long, last_id long"
# Keep row groups small so that reading a few documents scans only a few shards.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "8",
    "parquet.enable.dictionary": "false",
}


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    part_bytes: int = PART_BYTES,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    A shard contains whole documents totalling about ``shard_tokens`` tokens, or a single longer
    document. A null or empty text is encoded as just ``end_id``. Null ``doc_id`` values sort first,
    and rows with a duplicate ``doc_id`` are all written, ordered by text. Empty input produces no
    shards, and extra columns are ignored. ``folder`` must not already be in use.
    """
    spark = docs.sparkSession
    file_systems = HadoopFileSystems(docs.sparkSession)
    file_systems.require_unused(folder)
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset = None, 0
        for batch in split_batches_by_bytes(batches):
            encoder = encoder or TextEncoder(tokenizer_definition)
            token_ids, doc_offsets = encoder.encode(batch["text"])
            # Arrow's pool would otherwise retain the word-splitting memory, which NumPy cannot use.
            pa.default_memory_pool().release_unused()
            token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
            lengths = np.diff(doc_offsets) + 1
            doc_offsets = lengths_to_offsets(lengths)
            for rows in split_by_size(lengths, shard_tokens):
                start = doc_offsets[rows.start]
                stop = doc_offsets[rows.stop]
                grammar = compress(token_ids[start:stop])
                yield _build_shard_row(
                    offset + start, batch["doc_id"][rows], lengths[rows], grammar
                )
            offset += len(token_ids)

    texts = select_id_and_text(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // part_bytes)
    )
    # Range partitioning collects sampled keys on the driver, so use only a prefix of the text.
    partitioned = texts.repartitionByRange(
        n_partitions, "doc_id", F.substring("text", 1, 16)
    )
    shards = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode_partition, _SHARD_SCHEMA
    )
    shards_with_metadata = shards.withColumns(
        {
            "part": F.spark_partition_id(),
            "first_id": F.array_min("doc_ids"),
            "last_id": F.array_max("doc_ids"),
        }
    )
    # Limit the batch size: the executor and its Python worker hold several off-heap copies.
    with arrow_batch_limit(spark, SLICE_BYTES):
        shards_with_metadata.write.options(**_PARQUET_OPTIONS).parquet(
            f"{folder}/shards"
        )

    lengths = _read_shards(spark, folder).select(
        "part", F.explode("doc_lengths").alias("length")
    )
    token_counts = dict(lengths.groupBy("part").sum("length").collect())
    partition_ids = range(max(token_counts, default=-1) + 1)
    *part_starts, n_tokens = accumulate(
        (token_counts.get(part, 0) for part in partition_ids), initial=0
    )
    manifest = {"end_id": end_id, "n_tokens": n_tokens, "part_starts": part_starts}
    file_systems.write_json(f"{folder}/manifest.json", manifest)


def read_token_shards(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, stream offset (``start``), ``n_tokens`` and ``ids``.

    Token ids are little-endian uint32 values. ``doc_id_range`` is an inclusive filter on
    ``doc_id``: shards outside the range are skipped, and only matching documents are decoded.
    """
    manifest = json.loads(HadoopFileSystems(spark).read_text(f"{folder}/manifest.json"))
    part_start = literal_array(manifest["part_starts"], "bigint")[F.col("part")]
    shards = _read_shards(spark, folder).withColumn(
        "start", part_start + F.col("offset")
    )
    if doc_id_range:
        shards = shards.where(
            (F.col("last_id") >= doc_id_range[0])
            & (F.col("first_id") <= doc_id_range[1])
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                yield from _decode_shard(shard, doc_id_range)

    return shards.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_STORED_SHARD_SCHEMA).parquet(
        escape_glob(f"{folder}/shards")
    )


def _build_shard_row(
    offset: int, doc_ids: pa.Array, doc_lengths: np.ndarray, grammar: Grammar
) -> pa.RecordBatch:
    symbol_bytes = 2 if len(grammar.lengths) <= 1 << 16 else 4
    list_offsets = np.array([0, len(doc_ids)])
    return pa.record_batch(
        {
            "offset": [offset],
            "doc_ids": to_list_array(doc_ids, list_offsets),
            "doc_lengths": to_list_array(doc_lengths, list_offsets),
            "symbol_bytes": [symbol_bytes],
            "terminals": [grammar.terminals.astype("<u4").tobytes()],
            "rules": [grammar.rules.astype(f"<u{symbol_bytes}").tobytes()],
            "lengths": [grammar.lengths.astype("<u4").tobytes()],
            "sequence": [grammar.sequence.astype(f"<u{symbol_bytes}").tobytes()],
        }
    )


def _decode_shard(
    shard: pa.StructScalar, doc_id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    def read_uint_array(field: str, item_size: int) -> np.ndarray:
        return np.frombuffer(shard[field].as_buffer(), f"<u{item_size}")

    doc_ids = shard["doc_ids"].values
    start, stop = 0, len(doc_ids)
    if doc_id_range:
        start = doc_ids.null_count + pc.less(doc_ids, doc_id_range[0]).true_count
        stop -= pc.greater(doc_ids, doc_id_range[1]).true_count
    if start >= stop:
        return
    symbol_bytes = shard["symbol_bytes"].as_py()
    grammar = Grammar(
        terminals=read_uint_array("terminals", 4),
        rules=read_uint_array("rules", symbol_bytes).reshape(-1, 2),
        lengths=read_uint_array("lengths", 4),
        sequence=read_uint_array("sequence", symbol_bytes),
    )
    doc_offsets = lengths_to_offsets(shard["doc_lengths"].values.to_numpy())[
        start : stop + 1
    ]
    token_ids = grammar.extract(doc_offsets[0], doc_offsets[-1]).astype(
        "<u4", copy=False
    )
    yield pa.record_batch(
        {
            "doc_id": doc_ids[start:stop],
            "start": shard["start"].as_py() + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids": unflatten_bytes(token_ids, doc_offsets - doc_offsets[0]),
        }
    )
