"""A persisted region-by-sample matrix that is updated incrementally as samples are processed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from methylgrid.functions.intervals import REGION_COLUMNS, REGION_SCHEMA
from methylgrid.functions.rates import finite_or_null
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.stores.tables import SampleTable, StoredTable


class MatrixStore:
    """Stores a fixed region list and the non-missing matrix values, partitioned by sample.

    A merge writes only the incoming samples, regardless of the size of the matrix.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._regions = StoredTable(spark, f"{folder}/regions", REGION_SCHEMA)
        self._values = SampleTable(
            spark,
            f"{folder}/values",
            f"sample_id string, {REGION_SCHEMA}, meth_rate double",
        )

    def exists(self) -> bool:
        """Return whether :meth:`create` has completed."""
        return self._regions.exists()

    def create(self, matrix: RegionMatrix) -> None:
        """Store the initial matrix, which defines the fixed region list."""
        if self.exists():
            raise FileExistsError(
                f"A matrix is already stored in {self._regions.folder}"
            )
        self._put(matrix.cells(), matrix.samples)
        self._regions.replace(matrix.rows)

    def merge(self, rates: DataFrame, samples: Sequence[str]) -> None:
        """Add or overwrite ``samples`` in one commit, dropping rates for unknown regions."""
        if not self.exists():
            raise FileNotFoundError(f"No matrix is stored in {self._regions.folder}")
        self._put(
            rates.join(self._regions.read(), list(REGION_COLUMNS), "left_semi"), samples
        )

    def read(self) -> RegionMatrix:
        """Return the current matrix, with samples in insertion order."""
        samples = self._values.samples()
        return RegionMatrix.from_rates(
            self._values.read(samples), self._regions.read(), samples
        )

    def _put(self, rates: DataFrame, samples: Sequence[str]) -> None:
        self._values.put(
            rates.where(finite_or_null().isNotNull()).hint("rebalance", "sample_id"),
            samples,
        )
