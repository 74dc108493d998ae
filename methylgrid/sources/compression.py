"""Detect compression codecs from magic bytes.

Spark selects a codec by file extension. Files with a misleading extension, such as block gzip named
``.bgz`` or plain text named ``.gz``, are read as binary instead and decompressed on the executors.
"""

from __future__ import annotations

import bz2
import gzip
import io
import zlib
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from methylgrid.sources.files import DataFile, escape_glob

UNCOMPRESSED = "none"
# Codec name -> (magic bytes, file extension, open function).
_CODECS = {
    "gzip": (b"\x1f\x8b", ".gz", gzip.open),
    "bzip2": (b"BZh", ".bz2", bz2.open),
}
# A file read as binary is a single value, so it must fit in one task's memory.
MAX_FETCHED_BYTES = 1 << 30
_CHUNK_BYTES = 4 << 20


def detect_compression(content: bytes | None) -> str:
    """Return ``gzip``, ``bzip2`` or ``none`` based on a file's magic bytes."""
    starts_with = (content or b"").startswith
    return next(
        (codec for codec, (magic, _, _) in _CODECS.items() if starts_with(magic)),
        UNCOMPRESSED,
    )


def has_codec_mismatch(file: DataFile) -> bool:
    """Return whether the file's extension and magic bytes indicate different codecs."""
    ends_with = file.path.endswith
    expected_codec = next(
        (codec for codec, (_, ext, _) in _CODECS.items() if ends_with(ext)),
        UNCOMPRESSED,
    )
    return file.magic is not None and expected_codec != detect_compression(file.magic)


def read_decompressed_lines(
    spark: SparkSession, files: Collection[DataFile]
) -> DataFrame:
    """Read files as ``uri`` and ``line_text``, regardless of their extension.

    A corrupt file fails the job with an error that names the file.
    """
    for file in files:
        if file.size > MAX_FETCHED_BYTES:
            codec = detect_compression(file.magic)
            raise ValueError(
                f"Rename this large file to show its compression, {codec}: {file.path}"
            )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, content in _iter_file_contents(batches):
            for chunk_index, chunk in enumerate(
                _iter_decompressed_chunks(uri, content)
            ):
                text = chunk.decode("utf-8" if chunk_index else "utf-8-sig", "replace")
                lines = text.removesuffix("\n").split("\n")
                yield pa.record_batch(
                    {"uri": pa.repeat(uri, len(lines)), "line_text": lines}
                )

    return _read_binary_files(spark, files).mapInArrow(
        decompress, "uri string, line_text string"
    )


def find_corrupt_files(
    spark: SparkSession, files: Collection[DataFile]
) -> set[DataFile]:
    """Return the files that cannot be opened or fully decompressed, checked in one parallel pass.

    Files larger than ``MAX_FETCHED_BYTES`` are not checked; a corrupt one fails when it is scanned.
    """

    def check_integrity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, content in _iter_file_contents(batches):
            try:
                sum(map(len, _iter_decompressed_chunks(uri, content)))
            except ValueError:
                yield pa.record_batch({"uri": [uri]})

    compressed = [
        f
        for f in files
        if detect_compression(f.magic) != UNCOMPRESSED and f.size <= MAX_FETCHED_BYTES
    ]
    failed = (
        _read_binary_files(spark, compressed)
        .mapInArrow(check_integrity, "uri string")
        .collect()
        if compressed
        else []
    )
    corrupt_uris = {row.uri for row in failed}
    return {file for file in files if file.magic is None or file.uri in corrupt_uris}


def _read_binary_files(spark: SparkSession, files: Collection[DataFile]) -> DataFrame:
    binary_df = spark.read.format("binaryFile").load(
        [escape_glob(file.path) for file in files]
    )
    return binary_df.selectExpr("_metadata.file_path AS uri", "content")


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for uri, content in zip(batch["uri"], batch["content"], strict=True):
            yield uri.as_py(), content.as_py()


def _iter_decompressed_chunks(uri: str, content: bytes) -> Iterator[bytes]:
    """Yield the decompressed content in chunks that end on line boundaries."""
    codec = detect_compression(content)
    stream = io.BytesIO(content)
    try:
        with stream if codec == UNCOMPRESSED else _CODECS[codec][2](stream) as reader:
            while chunk := reader.read(_CHUNK_BYTES):
                yield chunk + reader.readline()
    except (OSError, EOFError, zlib.error) as error:
        raise ValueError(f"The compressed file is damaged: {uri}") from error
