"""Helpers for checkpoints, scratch tables and bounded data transfer to and from the driver."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.methylgrid.broadcastBytes"
_MAX_BROADCAST_BYTES = 2 << 30
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Sample names are held in driver memory, like the header of a matrix file.
MAX_SAMPLES = 1_000_000
# Grouping or sorting this many narrow rows takes a few hundred MiB.
ROWS_PER_PARTITION = 1 << 19
# Write options for scratch tables with one row per site.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and default outputs."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="methylgrid-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a Parquet table that is deleted on application exit.

    This allows column pruning and gives the optimizer the actual size. A checkpoint keeps the size
    estimate instead, whose digit count multiplies across iterative joins until planning stalls.
    """
    return ScratchTable(df).rows


class ScratchTable:
    """The temporary Parquet table behind :func:`materialize_table`; it can be released early."""

    def __init__(self, df: DataFrame, options: Mapping[str, str] | None = None) -> None:
        spark = df.sparkSession
        scratch_dir = new_scratch_path(spark, "scratch")
        df.write.options(**(options or {})).parquet(scratch_dir)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._system.deleteOnExit(self._path)
        self.rows = spark.read.schema(df.schema).parquet(scratch_dir)
        if scope := _scratch_scope.get():
            scope.callback(self.release)

    def release(self) -> None:
        """Delete this table's directory. ``rows`` must not be read afterwards."""
        self._system.delete(self._path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release the scratch tables that this thread created inside the context.

    Any results that depend on them must be written before the context exits.
    """
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


@contextmanager
def arrow_batch_limit(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``n_bytes`` for jobs started in the context."""
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    spark.conf.set(ARROW_BATCH_BYTES_KEY, n_bytes)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, previous_limit)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently to avoid idle cores, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def broadcast_budget(spark: SparkSession) -> int:
    """Return the broadcast byte limit: as configured, or 1/8 of the smallest heap up to 2 GiB."""
    configured_bytes = spark.conf.get(BROADCAST_BYTES_KEY, None)
    if configured_bytes is not None:
        return int(configured_bytes)
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if not is_local(spark):
        heap_bytes = min(
            heap_bytes,
            spark._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g") << 20,
        )
    return min(heap_bytes // 8, _MAX_BROADCAST_BYTES)


def estimate_num_partitions(df: DataFrame, n_rows: int | None = None) -> int:
    """Estimate a partition count that uses all cores and fits narrow rows without spilling.

    Runs a count on ``df`` unless ``n_rows`` is provided.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_rows = df.count() if n_rows is None else n_rows
    return max(cores, -(-n_rows // ROWS_PER_PARTITION))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``, raising an error instead of truncating if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return rows


def collect_sample_ids(df: DataFrame) -> list[str]:
    """Return the sorted distinct values of ``sample_id``."""
    rows = collect_bounded(df.select("sample_id").distinct(), MAX_SAMPLES, "samples")
    return sorted(row.sample_id for row in rows)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with exact size statistics whose scan needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
