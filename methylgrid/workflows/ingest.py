"""Ingest bedGraph files into a site table, so that the raw text is parsed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from methylgrid.sources.records import parse_cohort
from methylgrid.sources.sheets import SampleSheet
from methylgrid.stores.sites import LINE_COUNT_COLUMNS, SiteStore


def ingest_sites(
    spark: SparkSession, sheet_path: str, store_folder: str, mode: str = "rate"
) -> DataFrame:
    """Ingest the sites of every usable sample in a sample sheet and return a load summary.

    Reloading a sample overwrites its rows. A missing file raises an error and leaves the store
    unchanged; an empty file produces a sample with no rows. For each sample, the summary contains
    ``file_path``, ``n_lines``, ``n_skipped`` (header lines), ``n_rejected``, ``n_loaded`` and the
    ``mean_rate`` of the loaded sites.
    """
    store = SiteStore(spark, store_folder, mode)
    sheet = SampleSheet.read(spark, sheet_path)
    store.load(parse_cohort(spark, sheet, mode), sheet.samples)
    summary = sheet.table(spark).join(store.account(sheet.samples), "sample_id", "left")
    return summary.fillna(0, list(LINE_COUNT_COLUMNS))
