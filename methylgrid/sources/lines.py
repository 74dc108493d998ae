"""Read plain or compressed text files, regardless of extension, into one DataFrame of lines."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.runtime import create_local_table
from methylgrid.sources.compression import has_codec_mismatch, read_decompressed_lines
from methylgrid.sources.files import DataFile, HadoopFileSystems, escape_glob

FileListing = Mapping[str, list[DataFile]]

_LISTING_THREADS = 16
_PATHS_PER_THREAD = 64
_MAX_BROADCAST_FILES = 500_000
_LARGE_GZIP_BYTES = 32 << 20


def list_files(spark: SparkSession, paths: Iterable[str]) -> FileListing:
    """Map each file or directory path to its data files, omitting paths that do not exist."""
    paths = list(dict.fromkeys(paths))
    # On an object store each call is a network request, so list many paths in parallel.
    with ThreadPoolExecutor(
        min(_LISTING_THREADS, 1 + len(paths) // _PATHS_PER_THREAD)
    ) as pool:
        file_lists = list(pool.map(HadoopFileSystems(spark).data_files, paths))
    return {
        path: files
        for path, files in zip(paths, file_lists, strict=True)
        if files is not None
    }


def require_files(
    spark: SparkSession, paths: Iterable[str], description: str
) -> FileListing:
    """Like :func:`list_files`, but raise ``FileNotFoundError`` if any path is missing."""
    paths = list(paths)
    listing = list_files(spark, paths)
    missing_paths = [path for path in paths if path not in listing]
    if missing_paths:
        suffix = (
            f" (and {len(missing_paths) - 1} more)" if len(missing_paths) > 1 else ""
        )
        raise FileNotFoundError(
            f"The {description} does not exist: {missing_paths[0]}{suffix}"
        )
    return listing


def read_lines(
    spark: SparkSession, paths: Iterable[str], description: str = "file"
) -> DataFrame:
    """Read all files as ``line_text``, with each line's input path in ``file_path``.

    A missing file raises an error; an empty file produces no rows.
    """
    return scan_lines(spark, require_files(spark, paths, description))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``file_path`` and ``line_text`` from each file that is moved into ``folder``."""
    text_df = spark.readStream.text(escape_glob(folder), lineSep="\n")
    return text_df.selectExpr("_metadata.file_path", "value AS line_text")


def scan_lines(spark: SparkSession, listing: FileListing) -> DataFrame:
    """Read ``file_path`` and ``line_text`` from files that are known to exist."""
    files = sorted(
        {file for path_files in listing.values() for file in path_files if file.size}
    )
    if not files:
        return create_local_table(spark, [], "file_path string, line_text string")

    # Gzip and codec-mismatched files are not splittable, so repartition the lines of any that are
    # large enough to cause a straggler task.
    cores = spark.sparkContext.defaultParallelism
    size_threshold = max(
        _LARGE_GZIP_BYTES, 2 * sum(file.size for file in files) / cores
    )
    large_files = [file for file in files if file.size > size_threshold]
    stragglers = {
        file
        for file in large_files
        if file.path.endswith(".gz") or has_codec_mismatch(file)
    }
    lines = _scan(spark, [file for file in files if file not in stragglers])
    if stragglers:
        lines = lines.union(_scan(spark, stragglers).repartition(cores))

    uri_path_pairs = [
        (file.uri, path) for path, path_files in listing.items() for file in path_files
    ]
    path_lookup = create_local_table(
        spark, uri_path_pairs, "uri string, file_path string"
    )
    if len(uri_path_pairs) <= _MAX_BROADCAST_FILES:
        path_lookup = F.broadcast(path_lookup)
    return lines.join(path_lookup, "uri").select("file_path", "line_text")


def read_first_line(spark: SparkSession, file: DataFile) -> str | None:
    """Return the first line of a file, or None if it is empty."""
    first_row = _scan(spark, [file]).first() if file.size else None
    return first_row and first_row.line_text


def _scan(spark: SparkSession, files: Collection[DataFile]) -> DataFrame:
    paths = [escape_glob(file.path) for file in files if not has_codec_mismatch(file)]
    text_df = spark.read.schema("line_text string").text(paths, lineSep="\n")
    lines = text_df.select(F.col("_metadata.file_path").alias("uri"), "line_text")
    mismatched_files = [file for file in files if has_codec_mismatch(file)]
    return (
        lines.union(read_decompressed_lines(spark, mismatched_files))
        if mismatched_files
        else lines
    )
