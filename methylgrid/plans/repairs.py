"""Repair a study's data and write it as input for the workflows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from methylgrid.functions.intervals import SITE_COLUMNS
from methylgrid.operators.repairs import (
    select_best_matches,
    count_repairs,
    count_profiled_rows,
    match_by_reciprocal_overlap,
    harmonise_sites,
    compute_sample_stats,
    filter_transferable_records,
)
from methylgrid.runtime import (
    COMPACT_PARQUET_OPTIONS,
    MAX_SAMPLES,
    ScratchTable,
    collect_bounded,
    new_scratch_path,
    materialize_table,
    collect_sample_ids,
)
from methylgrid.sources.files import HadoopFileSystems
from methylgrid.sources.rate_files import distinct_records
from methylgrid.sources.sheets import SampleSheet, derive_sample_names
from methylgrid.sources.sinks import publish_rates, publish_sites
from methylgrid.sources.tables import read_table


def harmonise_site_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise chromosome names and rate scales, deduplicate sites, and write workflow input."""
    output_path = output_dir or new_scratch_path(spark, "harmonised")
    sites = read_table(spark, data_dir, "site_calls")
    sample_stats = compute_sample_stats(sites)
    harmonised = ScratchTable(
        harmonise_sites(sites, sample_stats), COMPACT_PARQUET_OPTIONS
    ).rows
    repair_counts = collect_bounded(
        count_repairs(sites, harmonised, sample_stats), MAX_SAMPLES, "samples"
    )
    nonempty_samples = sample_stats.where(
        "sample_id IS NOT NULL AND n_rows > set_aside"
    )
    n_sites = count_profiled_rows(sample_stats) - sum(
        row.set_aside + row.merged for row in repair_counts
    )
    publish_sites(
        harmonised, collect_sample_ids(nonempty_samples), output_path, n_sites
    )
    HadoopFileSystems(spark).write_json(
        f"{output_path}/report.json", [row.asDict() for row in sorted(repair_counts)]
    )
    return harmonised


def transfer_rates_to_regions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map rates measured over different boundaries onto the region list and publish them."""
    output_path = output_dir or new_scratch_path(spark, "transferred")
    raw_records = read_table(spark, data_dir, "rate_records")
    records = materialize_table(
        filter_transferable_records(distinct_records(raw_records))
    )
    matches = materialize_table(
        match_by_reciprocal_overlap(records, read_table(spark, data_dir, "dmr_regions"))
    )
    rates = materialize_table(select_best_matches(matches))

    files = collect_bounded(
        raw_records.select("file_path").distinct(), MAX_SAMPLES, "files"
    )
    names_by_path = derive_sample_names(sorted(row.file_path for row in files))
    sheet = SampleSheet({name: path for path, name in names_by_path.items()})
    publish_rates(sheet.tag(rates), sheet.samples, output_path)
    unmatched_counts = (
        records.join(matches, ["file_path", *SITE_COLUMNS], "left_anti")
        .groupBy("file_path")
        .count()
    )
    report = {
        "records_without_region": dict.fromkeys(names_by_path, 0)
        | dict(unmatched_counts.collect())
    }
    HadoopFileSystems(spark).write_json(f"{output_path}/report.json", report)
    return rates
