"""Classify samples by tissue from their per-region methylation rates."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.functions.arrays import (
    mean_center,
    fill_with_mean,
    literal_array,
    sum_of_squares,
)
from methylgrid.functions.intervals import REGION_COLUMNS, REGION_SCHEMA
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.sources.files import HadoopFileSystems, escape_glob

# Avoids division by zero in the evidence score when a sample matches a tissue perfectly.
_MIN_RESIDUAL = 1e-3


@dataclass(frozen=True)
class TissueClassifier:
    """A nearest-centroid classifier backed by a DataFrame, so it can be as large as the matrix.

    Attributes:
        centroids: One row per region, with the tissue ``means`` and their variance as ``weight``.
        labels: The tissue label for each element of ``means``.
    """

    centroids: DataFrame
    labels: tuple[str, ...]

    @classmethod
    def fit(cls, matrix: RegionMatrix) -> TissueClassifier:
        """Compute each label's mean rates, imputing missing ones with the other tissues' mean."""
        if not matrix.samples:
            raise ValueError("There are no samples to learn tissues from.")
        tissue_means = matrix.tissue_means()
        variance = sum_of_squares(mean_center("rates")) / len(tissue_means.samples)
        centroids = tissue_means.rows.select(
            *REGION_COLUMNS,
            fill_with_mean("rates").alias("means"),
            variance.alias("weight"),
        )
        return cls(centroids, tissue_means.samples)

    def save(self, folder: str) -> None:
        """Save the model. Labels are written last, so a partial write cannot be loaded."""
        self.centroids.write.parquet(f"{folder}/centroids")
        HadoopFileSystems(self.centroids.sparkSession).write_json(
            f"{folder}/labels.json", self.labels
        )

    @staticmethod
    def is_stored(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a complete model."""
        return HadoopFileSystems(spark).exists(f"{folder}/labels.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TissueClassifier:
        """Load a model written by :meth:`save`."""
        file_systems = HadoopFileSystems(spark)
        file_systems.require(f"{folder}/labels.json", "tissue model")
        reader = spark.read.schema(
            f"{REGION_SCHEMA}, means array<double>, weight double"
        )
        labels = json.loads(file_systems.read_text(f"{folder}/labels.json"))
        return cls(reader.parquet(escape_glob(f"{folder}/centroids")), tuple(labels))

    def predict(self, rates: DataFrame, id_col: str = "sample_id") -> DataFrame:
        """Return ``n_regions``, ``predicted_label`` and ``confidence`` for each ``id_col`` value.

        Samples with no rate in any of the model's regions are omitted. The prediction is the tissue
        with the highest weighted correlation, so it is invariant to the rate scale. Confidence is
        that tissue's evidence score, 1 / (1 - correlation), divided by the sum over all tissues.
        """
        pairs = (
            rates.where(F.col("meth_rate").isNotNull())
            .join(self.centroids, list(REGION_COLUMNS))
            .select(
                id_col,
                "meth_rate",
                "weight",
                F.posexplode("means").alias("tissue", "mean"),
            )
        )
        rate = F.col("meth_rate")
        mean = F.col("mean")
        weight = F.col("weight")

        def covariance(a: Column, b: Column) -> Column:
            return F.sum(weight * a * b) * F.sum(weight) - F.sum(weight * a) * F.sum(
                weight * b
            )

        def stddev(a: Column) -> Column:
            has_variance = covariance(a, a) > 1e-12 * F.sum(weight * a) ** 2
            return F.when(has_variance, F.sqrt(covariance(a, a)))

        correlation = F.try_divide(covariance(rate, mean), stddev(rate) * stddev(mean))
        distance = (
            F.greatest(1 - F.coalesce(correlation, F.lit(0.0)), F.lit(0.0))
            + _MIN_RESIDUAL
        )
        best_tissue = F.min_by("tissue", F.struct(-F.col("evidence"), "tissue"))
        return (
            pairs.groupBy(id_col, "tissue")
            .agg(F.count("*").alias("n_regions"), (1 / distance).alias("evidence"))
            .groupBy(id_col)
            .agg(
                F.max("n_regions").alias("n_regions"),
                literal_array(self.labels, "string")[best_tissue].alias(
                    "predicted_label"
                ),
                (F.max("evidence") / F.sum("evidence")).alias("confidence"),
            )
        )
