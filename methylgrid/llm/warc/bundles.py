"""Write pages as indexed WARC bundles, and read back all records or a subset.

The output folder contains ``bundles/*.warc.zst`` and the Parquet table ``index/``, which maps each
record to its bundle, frame, and offset within the decompressed frame. Tasks write bundles directly
through Arrow file systems, using unique file names. Only indexed bundles are read, and Spark
commits the index, so output from failed or duplicate task attempts is never visible to readers.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from methylgrid.llm.arrays import split_batches_by_bytes
from methylgrid.llm.inputs import text_or_empty
from methylgrid.llm.joins import join_skewed, broadcast_if_small
from methylgrid.llm.warc.records import format_record, parse_record
from methylgrid.llm.warc.seekable import FrameReader, FrameWriter
from methylgrid.runtime import materialize_table, scratch_scope
from methylgrid.sources.files import HadoopFileSystems, escape_glob

MIN_REVISIT_BYTES = 1_000
FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 1 << 30
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_COMPRESSION_LEVEL = 3
_TASK_BYTES = 128 << 20
_FRAMES_PER_READ = 4
_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
_RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to long,"
    " refers_to_record string, payload_bytes long, payload_digest string, payload binary"
)

# One (record id, page id, serialized record) tuple per record in the frame.
Frame = list[tuple[str, int | None, bytes]]


def write_bundles(
    pages: DataFrame,
    folder: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to an unused ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisits that refer to it. A frame is closed once
    its records total ``frame_bytes``, so a record never spans frames regardless of its size. A new
    bundle is started once the current file reaches ``bundle_bytes``.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. Pages with
    a null id and all rows tied for the largest id are always responses. Rows with the same id and
    payload are all written and share a record id. Empty input produces an empty index, and extra
    columns are ignored.
    """
    file_systems = HadoopFileSystems(pages.sparkSession)
    file_systems.require_unused(folder)
    bundles_uri = file_systems.absolute(f"{folder}/bundles")
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _build_frames(batches, date, frame_bytes)
        for first_frame in frames:
            for entries in _write_bundle(
                bundles_uri, chain([first_frame], frames), bundle_bytes
            ):
                yield pa.RecordBatch.from_pylist(entries, schema)

    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    with scratch_scope():
        index = _mark_revisits(payloads, min_revisit_bytes).mapInArrow(
            write_partition, _INDEX_SCHEMA
        )
        index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which has one row per record.

    The columns are ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``.
    """
    return spark.read.schema(_INDEX_SCHEMA).parquet(escape_glob(f"{folder}/index"))


def read_records(
    spark: SparkSession, folder: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read the records for the given index ``entries`` (default: all), fetching only their frames.

    The columns are ``record_id``, ``page_id``, ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` (SHA-1) and ``payload``. A revisit has a size and digest but a null payload;
    ``refers_to`` and ``refers_to_record`` identify the page and record that store the payload.
    """
    entries = read_index(spark, folder) if entries is None else entries
    bundles_uri = HadoopFileSystems(spark).absolute(f"{folder}/bundles")
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_file_system(bundles_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for bundle, bundle_entries in groupby(rows, itemgetter("bundle")):
            with file_system.open_input_file(f"{path}/{bundle}") as file:
                reader = FrameReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.read(frame_index)
                    spans = map(itemgetter("offset", "length"), frame_entries)
                    records = [
                        parse_record(content[offset : offset + length])
                        for offset, length in spans
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    total_bytes = entries.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // _TASK_BYTES)
    )
    return (
        entries.select("bundle", "frame", "offset", "length")
        .repartition(n_partitions, "bundle", F.expr(f"frame div {_FRAMES_PER_READ}"))
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, _RECORD_SCHEMA)
    )


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original_id``, which is set for revisits. Groups by digest only, never by payload."""
    is_eligible = (F.length("payload") >= min_bytes) & F.isnotnull("page_id")
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records has known collisions.
    hashed_pages = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    digests = materialize_table(hashed_pages.where(is_eligible).drop("payload"))
    originals = materialize_table(
        digests.groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = join_skewed(digests, originals, ["digest"], "copies").where(
        "page_id < original_id"
    )
    revisits = broadcast_if_small(
        revisits.select("page_id", "digest", "original_id").distinct(), 32
    )
    return hashed_pages.join(revisits, ["page_id", "digest"], "left").drop("digest")


def _build_frames(
    batches: Iterable[pa.RecordBatch], date: str, frame_bytes: int
) -> Iterator[Frame]:
    frame, size = [], 0
    for batch in split_batches_by_bytes(batches, "payload"):
        for page in batch.to_pylist():
            record_id, record = format_record(**page, date=date)
            frame.append((record_id, page["page_id"], record))
            size += len(record)
            if size >= frame_bytes:
                yield frame
                frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    bundles_uri: str, frames: Iterable[Frame], bundle_bytes: int
) -> Iterator[list[dict]]:
    """Write ``frames`` to a new bundle until it is full, yielding each frame's index entries."""
    file_system, path = _resolve_file_system(bundles_uri)
    file_system.create_dir(path)
    bundle = f"{uuid.uuid4().hex}.warc.zst"
    with file_system.open_output_stream(f"{path}/{bundle}", compression=None) as stream:
        writer = FrameWriter(stream, _COMPRESSION_LEVEL)
        for frame in frames:
            frame_index = writer.write(b"".join(record for _, _, record in frame))
            entries, offset = [], 0
            for record_id, page_id, record in frame:
                id_fields = {
                    "record_id": record_id,
                    "page_id": page_id,
                    "bundle": bundle,
                }
                entries.append(
                    id_fields
                    | {"frame": frame_index, "offset": offset, "length": len(record)}
                )
                offset += len(record)
            yield entries
            if stream.tell() >= bundle_bytes:
                break
        writer.finish()


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
