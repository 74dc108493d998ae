"""Streaming jobs over files that arrive incrementally: bedGraph text and completed samples' rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_COLUMNS, REGION_SCHEMA, is_autosome
from methylgrid.functions.rates import finite_or_null
from methylgrid.operators.markers import (
    aggregate_target_and_other,
    with_coverage_checked_markers,
)
from methylgrid.operators.matrix import with_sample_columns
from methylgrid.operators.overlap import distinct_regions, overlap_join
from methylgrid.operators.rates import mean_rates, to_partial_aggregates
from methylgrid.options import DEFAULT_RULE, MarkerRule
from methylgrid.runtime import materialize, collect_sample_ids
from methylgrid.sources.records import SITE_LAYOUTS, accepted, parse_lines
from methylgrid.sources.sheets import SampleSheet
from methylgrid.stores.tables import ChangeId, StoredTable
from methylgrid.streaming.jobs import (
    StreamingJob,
    batch_change_id,
    deduplicate_stream,
    start_aggregate_upsert,
    region_bucket,
    get_storage_schema,
    start,
)

_SAMPLES_BUCKET = -1


def start_file_rates(
    lines: DataFrame, regions: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain the mean region rates per ``file_path`` as bedGraph lines arrive."""
    sites = accepted(parse_lines(lines, SITE_LAYOUTS["rate"]))
    matched = overlap_join(
        to_partial_aggregates(sites), materialize(distinct_regions(regions))
    )
    return start_aggregate_upsert(
        mean_rates(matched, "file_path"), ["file_path", *REGION_COLUMNS], folder, every
    )


def start_marker_set(
    records: DataFrame,
    manifest: SampleSheet,
    folder: str,
    every: str | None = None,
    rule: MarkerRule = DEFAULT_RULE,
    n_buckets: int = 24,
) -> StreamingJob:
    """Maintain the marker set as rate records arrive for the files in ``manifest``.

    Each region's means are updated incrementally, and markers are reselected in the buckets that
    changed. Only a new target sample triggers a recompute of all buckets, because it can invalidate
    markers in regions for which it has no records. ``n_buckets`` must not change between runs that
    use the same ``folder``.
    """
    spark = records.sparkSession
    markers_table = StoredTable(
        spark,
        f"{folder}/markers",
        f"{REGION_SCHEMA}, target_mean double, other_mean double, abs_diff double",
        bucket=region_bucket(n_buckets),
    )
    deduped = deduplicate_stream(records, ["file_path", *REGION_COLUMNS]).withColumn(
        "meth_rate", finite_or_null()
    )
    rates = with_sample_columns(manifest.tag(deduped), rule.kept(manifest.samples))
    # Emit each record twice: keyed by region (null sample_id) and by sample (null region).
    keys = [*REGION_COLUMNS, "sample_id"]
    stacked = rates.selectExpr(
        "label",
        "meth_rate",
        f"stack(2, {', '.join(REGION_COLUMNS)}, NULL, NULL, NULL, NULL, sample_id) AS ({', '.join(keys)})",
    )
    aggregate_df = aggregate_target_and_other(stacked, keys, rule)
    bucket = F.when(F.isnull("sample_id"), region_bucket(n_buckets)).otherwise(
        _SAMPLES_BUCKET
    )
    means_table = StoredTable(
        spark, f"{folder}/table", get_storage_schema(aggregate_df), keys, bucket
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        means_table.add(batch_df, batch_change_id(batch_id))
        n_targets = len(
            rule.targets(collect_sample_ids(means_table.read({str(_SAMPLES_BUCKET)})))
        )
        change_id = ChangeId(f"{n_targets} target samples", batch_id)
        stale_buckets = (
            means_table.buckets_of(batch_df)
            if markers_table.last_applied(change_id.source) >= 0
            else None
        )
        contrasts = with_coverage_checked_markers(
            means_table.read(stale_buckets).where(is_autosome()), n_targets, rule
        )
        markers_table.replace(contrasts.where("is_marker"), change_id, stale_buckets)

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamingJob(start(spark, writer, folder, every), markers_table.read)
