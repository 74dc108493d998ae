"""Helpers for starting fault-tolerant streaming jobs that resume from a checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from methylgrid.runtime import is_local
from methylgrid.stores.tables import ChangeId, StoredTable

# Results must be exact for arbitrarily late data, so there is no watermark and state must be kept
# off-heap. These defaults apply only to settings that the session has not configured.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingJob:
    """A running ``query`` and a ``read`` callable that returns its current stored result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``).

    Without an interval, the query processes all available input and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and one machine gains nothing from 200 state stores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        return writer.trigger(**trigger).start(checkpointLocation=f"{folder}/progress")
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Spark would shuffle every duplicate to the single task that holds the key's state, so each Arrow
    batch is first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {key: batch[key] for key in keys} | {"row": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def batch_change_id(batch_id: int) -> ChangeId:
    """Return the idempotency key for a micro-batch, which makes replayed writes a no-op."""
    return ChangeId("stream", batch_id)


def region_bucket(n_buckets: int) -> Column:
    """Hash regions into buckets by megabase, so that neighbouring regions are updated together."""
    return F.expr(f"pmod(xxhash64(chrom, shiftright(region_start, 20)), {n_buckets:d})")


def get_storage_schema(df: DataFrame) -> str:
    """Return the DDL schema string for a table that stores ``df``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def start_aggregate_upsert(
    aggregate_df: DataFrame, keys: Sequence[str], folder: str, every: str | None
) -> StreamingJob:
    """Upsert the changed rows of a streaming aggregate into ``folder/table``."""
    spark = aggregate_df.sparkSession
    table = StoredTable(
        spark, f"{folder}/table", get_storage_schema(aggregate_df), keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_id = batch_change_id(batch_id)
        if table.has_applied(change_id):
            # Spark commits a micro-batch's state only if all its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(batch_df, change_id)

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamingJob(start(spark, writer, folder, every), table.read)
