"""Parquet tables with atomic, idempotent writes.

Each write creates a new data folder (a part) and then a small commit file listing the active parts.
Readers use the latest commit, so they never see a partial write. Nothing is overwritten or deleted;
cleanup of unreferenced parts is left to the storage retention policy. Concurrent writers to the
same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from methylgrid.functions.labels import safe_folder_name
from methylgrid.runtime import create_local_table
from methylgrid.sources.files import HadoopFileSystems, escape_glob
from methylgrid.sources.sinks import FOLDER_COLUMN, get_subfolder_names

# A bucket, or an unbucketed table, is compacted into one part once it has more parts than this.
MAX_PARTS = 24


class ChangeId(NamedTuple):
    """Idempotency key that lets a table skip a change it has already applied."""

    source: str
    sequence: int = 0


class _CommitLogTable:
    """Base class that manages a table's commit log and data folders."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._files = HadoopFileSystems(spark)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._files.exists(self._commit_path(1))

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/commits/{version:010d}.json"

    def _latest(self) -> dict:
        def is_uncommitted(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )
        if not version:
            return {"version": 0, "parts": [], "samples": {}, "applied": {}}
        return json.loads(self._files.read_text(self._commit_path(version)))

    def _new_part(self, state: dict) -> str:
        return f"part={state['version'] + 1:010d}-{uuid.uuid4().hex}"

    def _commit(self, state: dict, **updates) -> None:
        version = state["version"] + 1
        self._files.write_json(
            self._commit_path(version), {**state, **updates, "version": version}
        )

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        """Read the given parts, adding a ``part`` column that sorts in write order."""
        schema = f"{self.schema}, part string"
        if not parts:
            return create_local_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*(escape_glob(f"{self.folder}/{part}") for part in parts))


class StoredTable(_CommitLogTable):
    """A table that supports append and overwrite. With ``keys``, the latest row per key wins.

    If ``bucket`` (a numeric expression derived from the row key) is given, every write is
    partitioned by it, and individual buckets can be read or overwritten independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str] = (),
        bucket: Column | None = None,
    ) -> None:
        super().__init__(spark, folder, schema)
        self.keys, self._bucket = list(keys), bucket

    def read(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table, or of ``buckets``, that later commits do not affect."""
        parts = [
            part for part in self._latest()["parts"] if _is_in_buckets(part, buckets)
        ]
        df = self._scan(parts)
        needs_dedup = len(parts) > len(set(map(_parse_bucket, parts)))
        return (self._newest(df) if needs_dedup else df).select(self._columns)

    def buckets_of(self, df: DataFrame) -> set[str]:
        """Return the distinct buckets that the rows of ``df`` belong to."""
        return {str(row[0]) for row in df.select(self._bucket).distinct().collect()}

    def last_applied(self, source: str) -> int:
        """Return the latest committed sequence number for ``source``, or -1 if there is none."""
        return self._latest()["applied"].get(source, -1)

    def has_applied(self, change_id: ChangeId) -> bool:
        """Return whether this change, or a later one from the same source, is committed."""
        return self.last_applied(change_id.source) >= change_id.sequence

    def add(self, df: DataFrame, change_id: ChangeId | None = None) -> None:
        """Append ``df``, or upsert one row per key if the table has keys."""
        self.replace(df, change_id, buckets=())
        part_counts = Counter(map(_parse_bucket, self._latest()["parts"]))
        if buckets_to_compact := {
            bucket for bucket, n in part_counts.items() if n > MAX_PARTS
        }:
            self.replace(self.read(buckets_to_compact), buckets=buckets_to_compact)

    def replace(
        self,
        df: DataFrame,
        change_id: ChangeId | None = None,
        buckets: Collection[str] | None = None,
    ) -> None:
        """Overwrite the table, or only ``buckets``, with ``df``, which may read from this table."""
        if change_id and self.has_applied(change_id):
            return
        state = self._latest()
        df = df.select(self._columns)
        new_parts = [part := self._new_part(state)]
        if self._bucket is None:
            df.write.parquet(f"{self.folder}/{part}")
        else:
            df = df.withColumn("bucket", self._bucket).hint("rebalance", "bucket")
            df.write.partitionBy("bucket").parquet(f"{self.folder}/{part}")
            new_parts = [
                f"{part}/{name}"
                for name in self._files.children(f"{self.folder}/{part}")
            ]
            new_parts = sorted(filter(_parse_bucket, new_parts))
        retained_parts = [
            old_part
            for old_part in state["parts"]
            if not _is_in_buckets(old_part, buckets)
        ]
        applied = state["applied"] | (dict([change_id]) if change_id else {})
        self._commit(state, parts=retained_parts + new_parts, applied=applied)

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df
        row_number = F.row_number().over(
            Window.partitionBy(self.keys).orderBy(F.desc("part"))
        )
        return df.withColumn("_age", row_number).where("_age = 1")


class SampleTable(_CommitLogTable):
    """A table partitioned by ``sample_id``, where writes overwrite whole sample partitions."""

    def samples(self) -> list[str]:
        """Return all stored sample IDs in insertion order, including samples with no rows."""
        return list(self._latest()["samples"])

    def samples_with_rows(self) -> list[str]:
        """Return the IDs of stored samples that have at least one row."""
        return [sample for sample, part in self._latest()["samples"].items() if part]

    def read(self, samples: Sequence[str] | None = None) -> DataFrame:
        """Return the rows for ``samples`` (default: all), scanning only their partitions."""
        sample_parts = self._latest()["samples"]
        parts = [
            sample_parts[sample]
            for sample in (sample_parts if samples is None else samples)
        ]
        return self._scan([part for part in parts if part]).select(self._columns)

    def put(self, df: DataFrame, samples: Sequence[str]) -> None:
        """Atomically add or overwrite ``samples``. A sample with no rows in ``df`` becomes empty."""
        state = self._latest()
        part = self._new_part(state)
        output_df = df.select(
            *self._columns, safe_folder_name("sample_id").alias(FOLDER_COLUMN)
        )
        output_df.write.partitionBy(FOLDER_COLUMN).parquet(f"{self.folder}/{part}")
        written_folders = self._files.children(f"{self.folder}/{part}")
        sample_parts = {
            sample: f"{part}/{name}" if name in written_folders else None
            for sample, name in get_subfolder_names(self.spark, samples).items()
        }
        self._commit(state, samples=state["samples"] | sample_parts)


def _parse_bucket(part: str) -> str:
    return part.partition("/bucket=")[2]


def _is_in_buckets(part: str, buckets: Collection[str] | None) -> bool:
    return buckets is None or _parse_bucket(part) in buckets
