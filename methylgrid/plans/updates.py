"""Incremental updates that refresh stored results without a full recomputation.

Each query initializes ``output_dir`` if it holds no result yet, applies the update and returns the
stored result. Queries are idempotent: rerunning one on the same directory gives the same rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.functions.arrays import literal_array
from methylgrid.functions.intervals import REGION_COLUMNS
from methylgrid.plans.inputs import read_bed_regions
from methylgrid.runtime import new_scratch_path, collect_sample_ids
from methylgrid.sources.rate_files import distinct_records
from methylgrid.sources.sheets import SampleSheet
from methylgrid.sources.tables import (
    read_atlas,
    read_sheet,
    read_sites_and_regions,
    read_table,
)
from methylgrid.stores.matrix import MatrixStore
from methylgrid.stores.rates import TOP_UP, ReadTotalStore, RegionRateStore
from methylgrid.workflows.resume import ResumableRun


def matrix_upsert_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly processed samples into the stored atlas and return its cells."""
    atlas = read_atlas(spark, data_dir)
    store = MatrixStore(spark, output_dir or new_scratch_path(spark, "matrix-store"))
    if not store.exists():
        store.create(atlas)

    manifest = SampleSheet.from_rows(read_sheet(spark, data_dir, "rates"))
    records = read_table(spark, data_dir, "rate_records")
    incoming_samples = collect_sample_ids(manifest.tag(records))
    store.merge(manifest.tag(distinct_records(records)), incoming_samples)

    changes = dict.fromkeys(atlas.samples, "kept")
    changes |= {
        sample: "replaced" if sample in changes else "added"
        for sample in incoming_samples
    }
    merged = store.read()
    change_types = literal_array(
        (changes.get(sample, "added") for sample in merged.samples), "string"
    )
    return merged.cells().select(
        "sample_id",
        *REGION_COLUMNS,
        "meth_rate",
        change_types[F.col("sample_ord")].alias("change"),
    )


def region_list_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored mean rates for the revised region list, computing only new regions."""
    sites, regions = read_sites_and_regions(spark, data_dir)
    store = RegionRateStore(spark, output_dir or new_scratch_path(spark, "rate-store"))
    if not store.exists():
        store.refresh(sites, regions)
    store.refresh(sites, read_bed_regions(spark, data_dir))
    return store.read()


def merge_top_up_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge top-up sequencing reads into the stored totals exactly once and return the totals."""
    sites, regions = read_sites_and_regions(spark, data_dir)
    store = ReadTotalStore(spark, output_dir or new_scratch_path(spark, "read-totals"))
    store.add(sites, regions, "cohort")
    store.add_calls(read_table(spark, data_dir, "call_feed"), regions)
    change_type = (
        F.when(F.col("last_delivery") != TOP_UP, "kept")
        .when(F.col("first_delivery") == TOP_UP, "inserted")
        .otherwise("updated")
    )
    return store.read().select(
        "sample_id",
        *REGION_COLUMNS,
        "meth_total",
        "unmeth_total",
        "meth_rate",
        change_type.alias("change"),
    )


def finish_cohort_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Start or resume a cohort run; ``reused`` flags samples that were already published."""
    sites, regions = read_sites_and_regions(spark, data_dir)
    run = ResumableRun(spark, output_dir or new_scratch_path(spark, "cohort-run"))
    if not run.has_begun():
        run.begin(collect_sample_ids(sites), regions)
    finished_samples = set(run.finished_samples())
    run.advance(sites)
    matrix = run.matrix()
    reused_flags = literal_array(
        (sample in finished_samples for sample in matrix.samples), "boolean"
    )
    return matrix.cells().select(
        "sample_id",
        *REGION_COLUMNS,
        "meth_rate",
        reused_flags[F.col("sample_ord")].alias("reused"),
    )
