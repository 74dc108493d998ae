"""Streaming jobs over the live feed of site calls.

Each call is counted exactly once, even if it arrives late or is duplicated, and results do not
depend on arrival order. Each job stores its checkpoint and tables in ``folder``. ``every`` is the
trigger interval; see :func:`methylgrid.streaming.jobs.start`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from methylgrid.functions.intervals import (
    REGION_COLUMNS,
    REGION_SCHEMA,
    SITE_COLUMNS,
    is_valid,
)
from methylgrid.functions.rates import depth, pooled_rate, total
from methylgrid.operators.ordering import SlicedWindow, is_skewed_group
from methylgrid.operators.overlap import distinct_regions, overlap_join
from methylgrid.runtime import materialize, run_concurrently
from methylgrid.sources.tables import SCHEMAS
from methylgrid.stores.tables import StoredTable
from methylgrid.streaming.jobs import (
    StreamingJob,
    batch_change_id,
    deduplicate_stream,
    start_aggregate_upsert,
    region_bucket,
    start,
)

_CELL_KEYS = ["sample_id", *REGION_COLUMNS]
_CELL_TIME_KEYS = [*_CELL_KEYS, "called_at"]
_CELL_SCHEMA = f"sample_id string, {REGION_SCHEMA}"
_LOG_SCHEMA = f"{_CELL_SCHEMA}, called_at timestamp_ntz, methylated bigint, reads bigint, batch_id bigint"
_REACHED_SCHEMA = (
    f"{_CELL_SCHEMA}, reached_at timestamp_ntz, n_reads bigint, meth_rate double"
)


def route_calls(calls: DataFrame, max_delay_seconds: float = 3600) -> DataFrame:
    """Add ``delay_seconds`` and a ``route``: ``invalid``, ``untimed``, ``late`` or ``accepted``."""
    # Subtract the timestamp_ntz values directly so the session time zone cannot affect the result.
    delay = (F.col("sent_at") - F.col("called_at")).cast("decimal(20,6)").cast("double")
    route = (
        F.when(~is_valid(SITE_COLUMNS), "invalid")
        .when(F.col("called_at").isNull(), "untimed")
        .when(delay > max_delay_seconds, "late")
        .otherwise("accepted")
    )
    return calls.withColumns({"route": route, "delay_seconds": delay})


def start_ingestion(
    calls: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Append accepted calls to the ``sites`` table and quarantine the rest in ``set_aside``.

    Both are partitions of one file sink, so each micro-batch commits to them atomically.
    """
    spark = calls.sparkSession
    table = F.when(F.col("route") == "accepted", "sites").otherwise("set_aside")
    routed = route_calls(deduplicate_stream(calls, ["call_id"])).withColumn(
        "table", table
    )
    writer = routed.writeStream.format("parquet").partitionBy("table")
    writer = writer.option("path", f"{folder}/calls")
    return StreamingJob(
        start(spark, writer, folder, every), lambda: read_ingested_calls(spark, folder)
    )


def read_ingested_calls(
    spark: SparkSession, folder: str, table: str | None = None
) -> DataFrame:
    """Read the committed calls from ``sites``, ``set_aside``, or both (the default)."""
    schema = f"{SCHEMAS['call_feed']}, route string, delay_seconds double, table string"
    calls = spark.read.schema(schema).parquet(f"{folder}/calls")
    return (calls.where(F.col("table") == table) if table else calls).drop("table")


def start_region_rates(
    calls: DataFrame, regions: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain the call count, read totals and pooled rate per sample and region."""
    grouped = _join_to_regions(deduplicate_stream(calls, ["call_id"]), regions).groupBy(
        _CELL_KEYS
    )
    rates = grouped.agg(
        F.count("*").alias("n_calls"),
        total("meth_count").alias("meth_total"),
        total("unmeth_count").alias("unmeth_total"),
        pooled_rate().alias("meth_rate"),
    )
    return start_aggregate_upsert(rates, _CELL_KEYS, folder, every)


def start_hourly_yield(
    calls: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain the call count, read count and pooled rate per sample and hour of instrument time."""
    # date_trunc would convert through the session time zone and lose an hour when DST starts.
    hour_start = F.expr(
        "make_timestamp_ntz("
        "year(called_at), month(called_at), day(called_at), hour(called_at), 0, 0)"
    )
    grouped = _deduplicate_timed_calls(calls).groupBy(
        "sample_id", hour_start.alias("hour_start")
    )
    yields = grouped.agg(
        F.count("*").alias("n_calls"),
        F.sum(depth()).alias("n_reads"),
        pooled_rate().alias("meth_rate"),
    )
    return start_aggregate_upsert(yields, ["sample_id", "hour_start"], folder, every)


def start_marker_scores(
    calls: DataFrame, markers: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain the fraction of marker reads that match the target tissue, per sample and day.

    Methylated reads match where the marker's ``diff`` is positive; otherwise unmethylated reads do.
    """
    target_like_count = F.when(F.col("diff") > 0, F.col("meth_count")).otherwise(
        F.col("unmeth_count")
    )
    n_reads = F.sum(depth())
    scores = (
        overlap_join(
            _deduplicate_timed_calls(calls),
            materialize(markers.select(*REGION_COLUMNS, "diff")),
        )
        .groupBy("sample_id", F.col("called_at").cast("date").alias("call_date"))
        .agg(
            n_reads.alias("n_reads"),
            total(target_like_count).alias("target_like_reads"),
            F.when(n_reads > 0, total(target_like_count) / n_reads).alias("score"),
        )
    )
    return start_aggregate_upsert(scores, ["sample_id", "call_date"], folder, every)


def start_depth_reached(
    calls: DataFrame,
    regions: DataFrame,
    folder: str,
    every: str | None = None,
    min_reads: int = 30,
    buckets_per_sample: int = 8,
) -> StreamingJob:
    """Track the instrument time at which each sample first reached ``min_reads`` in a region.

    A late call can change that time, and a negative count can invalidate it. Reads are therefore
    logged by timestamp, and the (sample, region) cells affected by a micro-batch are recomputed from
    the log. Only their buckets are read or written. ``buckets_per_sample`` must not change between
    runs that use the same ``folder``.
    """
    spark = calls.sparkSession
    bucket = F.xxhash64("sample_id", region_bucket(buckets_per_sample))
    log_table = StoredTable(spark, f"{folder}/reads", _LOG_SCHEMA, bucket=bucket)
    result_table = StoredTable(
        spark, f"{folder}/table", _REACHED_SCHEMA, _CELL_KEYS, bucket
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_entries = _build_log_entries(batch_df).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        prior_entries = log_table.read(log_table.buckets_of(new_entries)).where(
            F.col("batch_id") < batch_id
        )
        history = prior_entries.join(
            new_entries.select(_CELL_KEYS).distinct(), _CELL_KEYS, "left_semi"
        )
        affected_entries = materialize(history).union(new_entries)
        change_id = batch_change_id(batch_id)
        run_concurrently(
            spark,
            lambda: log_table.add(new_entries, change_id),
            lambda: result_table.add(
                find_first_threshold_crossing(affected_entries, min_reads), change_id
            ),
        )

    writer = _join_to_regions(
        _deduplicate_timed_calls(calls), regions
    ).writeStream.foreachBatch(process_batch)
    query = start(spark, writer, folder, every)
    return StreamingJob(
        query, lambda: result_table.read().where("reached_at IS NOT NULL")
    )


def find_first_threshold_crossing(log_df: DataFrame, min_reads: int) -> DataFrame:
    """Return the first time each cell's cumulative reads reach ``min_reads``, or nulls if never.

    A sliced window costs several shuffles, so it is used only for skewed cells that would cause
    straggler tasks. ``log_df`` is scanned more than once.
    """
    log_df = log_df.dropna(subset=_CELL_KEYS)
    is_skewed = is_skewed_group(log_df, _CELL_KEYS)
    unskewed_crossings = _select_first_crossing(
        _running_totals_by_cell(log_df.where(~is_skewed)), min_reads
    )
    skewed_crossings = _select_first_crossing(
        _running_totals_sliced(log_df.where(is_skewed)), min_reads
    )
    return unskewed_crossings.union(skewed_crossings)


def _build_log_entries(matched_calls: DataFrame) -> DataFrame:
    """Return the materialized read counts of ``matched_calls`` by cell and timestamp.

    Pre-aggregating calls with the same cell and timestamp requires a shuffle, so it is done only
    when it is estimated to more than halve the row count.
    """
    methylated = F.coalesce("meth_count", F.lit(0)).alias("methylated")
    entries = materialize(
        matched_calls.select(*_CELL_TIME_KEYS, methylated, depth().alias("reads"))
    )
    counts = entries.agg(
        F.count("*"), F.approx_count_distinct(F.xxhash64(*_CELL_TIME_KEYS))
    )
    n_entries, n_distinct_keys = counts.first()
    return (
        materialize(_aggregate_by_timestamp(entries))
        if 2 * n_distinct_keys < n_entries
        else entries
    )


def _aggregate_by_timestamp(log_df: DataFrame) -> DataFrame:
    return log_df.groupBy(_CELL_TIME_KEYS).agg(
        *(total(name).alias(name) for name in ("methylated", "reads"))
    )


def _running_totals_by_cell(log_df: DataFrame) -> DataFrame:
    """Add per-cell running totals ``n_methylated`` and ``n_reads``, inclusive of the row's timestamp."""
    cell_window = Window.partitionBy(_CELL_KEYS).orderBy("called_at")
    cumulative = cell_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return log_df.withColumns(
        {
            "n_methylated": F.sum("methylated").over(cumulative),
            "n_reads": F.sum("reads").over(cumulative),
        }
    )


def _running_totals_sliced(log_df: DataFrame) -> DataFrame:
    """Compute the same totals as :func:`_running_totals_by_cell`, splitting each cell across tasks."""
    prefix_sums = SlicedWindow.over(
        _aggregate_by_timestamp(log_df), _CELL_KEYS, ["called_at"]
    ).sum_before(earlier_methylated=F.col("methylated"), earlier_reads=F.col("reads"))
    return prefix_sums.rows.withColumns(
        {
            "n_methylated": F.col("earlier_methylated") + F.col("methylated"),
            "n_reads": F.col("earlier_reads") + F.col("reads"),
        }
    )


def _select_first_crossing(totals: DataFrame, min_reads: int) -> DataFrame:
    crossing = F.struct(
        F.col("called_at").alias("reached_at"),
        "n_reads",
        F.try_divide("n_methylated", "n_reads").alias("meth_rate"),
    )
    first_crossing = F.min(F.when(F.col("n_reads") >= min_reads, crossing))
    return (
        totals.groupBy(_CELL_KEYS)
        .agg(first_crossing.alias("first"))
        .select(*_CELL_KEYS, "first.*")
    )


def _deduplicate_timed_calls(calls: DataFrame) -> DataFrame:
    return deduplicate_stream(calls.where(F.col("called_at").isNotNull()), ["call_id"])


def _join_to_regions(calls: DataFrame, regions: DataFrame) -> DataFrame:
    return overlap_join(calls, materialize(distinct_regions(regions)))
