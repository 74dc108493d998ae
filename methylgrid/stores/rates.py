"""Persisted region rates, updated incrementally for region list changes or top-up sequencing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_COLUMNS, REGION_SCHEMA
from methylgrid.functions.rates import methylation_rate
from methylgrid.operators.overlap import distinct_regions
from methylgrid.operators.rates import match_sites, pooled_rates, region_rates
from methylgrid.runtime import materialize
from methylgrid.stores.tables import ChangeId, StoredTable

# Delivery name recorded for calls from top-up sequencing.
TOP_UP = "top-up"
_CELL_KEYS = ["sample_id", *REGION_COLUMNS]
_CALL_SCHEMA = (
    "call_id bigint, sample_id string, chrom string, site_start bigint, site_end bigint,"
    " meth_count bigint, unmeth_count bigint, top_up int"
)


class RegionRateStore:
    """Stores a cohort's rates for a region list that changes over time."""

    def __init__(self, spark: SparkSession, folder: str, mode: str = "rate") -> None:
        # Store the region list as rows with a null sample_id, so it commits atomically with the rates.
        schema = f"sample_id string, {REGION_SCHEMA}, meth_rate double, is_new boolean"
        self._table = StoredTable(spark, f"{folder}/{mode}", schema)
        self._mode = mode

    def exists(self) -> bool:
        """Return whether rates have been stored for any region list."""
        return self._table.exists()

    def refresh(self, sites: DataFrame, regions: DataFrame) -> None:
        """Switch to ``regions``: compute rates for added regions, drop removed ones, keep the rest.

        Idempotent: refreshing with the current region list is a no-op.
        """
        stored = self._table.read()
        new_regions = materialize(distinct_regions(regions))
        old_regions = stored.where("sample_id IS NULL")
        added = materialize(
            new_regions.join(old_regions, list(REGION_COLUMNS), "left_anti")
        )
        is_update = self.exists()
        if is_update and added.isEmpty() and new_regions.count() == old_regions.count():
            return
        rates = region_rates(sites, added, self._mode)
        new_rows = rates.unionByName(added, allowMissingColumns=True)
        retained = stored.join(
            new_regions, list(REGION_COLUMNS), "left_semi"
        ).withColumn("is_new", F.lit(False))
        self._table.replace(
            retained.unionByName(new_rows.withColumn("is_new", F.lit(is_update)))
        )

    def read(self) -> DataFrame:
        """Return the rates; ``is_new`` flags regions that were not in the previous region list."""
        return self._table.read().where("sample_id IS NOT NULL")


class ReadTotalStore:
    """Stores read totals per sample and region, applying each delivery of site calls exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            f"sample_id string, {REGION_SCHEMA}, meth_total bigint, unmeth_total bigint,"
            " first_delivery string, last_delivery string"
        )
        self._table = StoredTable(spark, folder, schema, keys=_CELL_KEYS)
        self._calls = StoredTable(spark, f"{folder}/calls", _CALL_SCHEMA)

    def add(self, sites: DataFrame, regions: DataFrame, delivery: str) -> None:
        """Add the read counts in ``sites``, unless ``delivery`` has already been applied.

        Only the affected (sample, region) cells are upserted, and earlier sites are not needed.
        """
        self._merge(sites, regions, ChangeId(delivery))

    def add_calls(self, calls: DataFrame, regions: DataFrame) -> None:
        """Add the read counts of each previously unseen ``call_id``, as the delivery ``TOP_UP``.

        New calls are appended to a write-ahead log and then applied to the totals, so each call is
        counted exactly once even if deliveries overlap or a run is interrupted.
        """
        logged_calls = self._calls.read()
        sequence = self._calls.last_applied(TOP_UP) + 1
        incoming_calls = (
            calls.withColumn("top_up", F.lit(sequence))
            .select(logged_calls.columns)
            .distinct()
        )
        new_calls = materialize(
            incoming_calls.join(logged_calls, "call_id", "left_anti")
        )
        if not new_calls.isEmpty():
            self._calls.add(new_calls, ChangeId(TOP_UP, sequence))
        pending_calls = self._calls.read().where(
            F.col("top_up") > self._table.last_applied(TOP_UP)
        )
        self._merge(
            pending_calls, regions, ChangeId(TOP_UP, self._calls.last_applied(TOP_UP))
        )

    def read(self) -> DataFrame:
        """Return each cell's totals, pooled ``meth_rate``, and first and last delivery."""
        rate = methylation_rate(F.col("meth_total"), F.col("unmeth_total"))
        return self._table.read().withColumn("meth_rate", rate)

    def _merge(self, sites: DataFrame, regions: DataFrame, change_id: ChangeId) -> None:
        if self._table.has_applied(change_id):
            return
        stored = self._table.read().select(
            *_CELL_KEYS,
            F.struct("meth_total", "unmeth_total", "first_delivery").alias("stored"),
        )
        merged = (
            pooled_rates(match_sites(sites, regions))
            .join(stored, _CELL_KEYS, "left")
            .select(
                *_CELL_KEYS,
                *(
                    (F.col(name) + F.coalesce(f"stored.{name}", F.lit(0)))
                    .cast("bigint")
                    .alias(name)
                    for name in ("meth_total", "unmeth_total")
                ),
                F.coalesce("stored.first_delivery", F.lit(change_id.source)).alias(
                    "first_delivery"
                ),
                F.lit(change_id.source).alias("last_delivery"),
            )
        )
        self._table.add(merged, change_id)
