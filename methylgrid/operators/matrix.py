"""The region-by-sample methylation matrix.

Each row stores its rates in a single array column rather than one column per sample. This keeps
query plan size independent of the number of samples, and makes every per-region operation, from
cleaning to marker selection, a row-level expression that needs no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.functions.arrays import array_mean, bind_once, literal_array, array_take
from methylgrid.functions.intervals import REGION_COLUMNS, is_valid
from methylgrid.functions.labels import label_of, group_samples_by_tissue
from methylgrid.functions.rates import finite_or_null
from methylgrid.operators.rates import region_rates
from methylgrid.runtime import (
    MAX_SAMPLES,
    create_local_table,
    materialize,
    materialize_table,
    collect_sample_ids,
)


@dataclass(frozen=True)
class RegionMatrix:
    """Methylation rates of distinct regions across named samples.

    Attributes:
        rows: ``chrom``, ``region_start``, ``region_end`` and ``rates``, which has one element per
            sample and null for missing values. Any other columns are region-level attributes.
        samples: Sample IDs, in the same order as the elements of ``rates``.
    """

    rows: DataFrame
    samples: tuple[str, ...]

    @classmethod
    def from_wide(cls, wide_df: DataFrame) -> RegionMatrix:
        """Build a matrix from three region columns then one per sample, deduplicating regions."""
        key_columns = wide_df.columns[:3]
        samples = wide_df.columns[3:]
        raw_rates = F.expr(
            f"CAST(array({', '.join(map(_quote_identifier, samples))}) AS array<double>)"
        )
        df = wide_df.select(*map(_quote_identifier, key_columns), raw_rates).toDF(
            *REGION_COLUMNS, "rates"
        )
        deduplicated_df = df.dropDuplicates(list(REGION_COLUMNS))
        rates = F.transform("rates", lambda rate: finite_or_null(rate))
        return cls(deduplicated_df.withColumn("rates", rates), tuple(samples))

    @classmethod
    def from_rates(
        cls, rates: DataFrame, regions: DataFrame, samples: Sequence[str]
    ) -> RegionMatrix:
        """Build a matrix by aligning sparse rates to a region list on exact coordinates.

        ``rates`` must have at most one row per sample and region. Every listed region gets a row,
        and rates of other regions or samples are dropped. The region list is unioned with the
        rates as one sentinel entry per region, which avoids a cross join of samples and regions.
        """
        n_samples = len(samples)
        entries_df = with_sample_columns(rates, samples).select(
            *REGION_COLUMNS, "sample_ord", finite_or_null().alias("rate")
        )
        sentinel_df = (
            regions.select(*REGION_COLUMNS)
            .distinct()
            .withColumn("sample_ord", F.lit(n_samples))
        )
        grouped_df = (
            entries_df.unionByName(sentinel_df, allowMissingColumns=True)
            .groupBy(*REGION_COLUMNS)
            .agg(
                F.sort_array(F.collect_list(F.struct("sample_ord", "rate"))).alias(
                    "entries"
                )
            )
            .where(F.element_at("entries", -1)["sample_ord"] == n_samples)
        )
        return cls(
            grouped_df.select(
                *REGION_COLUMNS, _sparse_to_dense(n_samples).alias("rates")
            ),
            tuple(samples),
        )

    @cached_property
    def _positions(self) -> dict[str, int]:
        return {sample: position for position, sample in enumerate(self.samples)}

    def rates_of(self, samples: Iterable[str]) -> Column:
        """Return an array column of the given samples' rates, including nulls."""
        return array_take(
            F.col("rates"), (self._positions[sample] for sample in samples)
        )

    def values_of(self, samples: Iterable[str]) -> Column:
        """Return an array column of the given samples' non-null rates."""
        return F.array_compact(self.rates_of(samples))

    def n_missing(self) -> Column:
        """Return the number of null rates in each row."""
        return (len(self.samples) - F.size(F.array_compact("rates"))).cast("bigint")

    def where(self, condition: Column | str) -> RegionMatrix:
        """Filter regions by ``condition``."""
        return RegionMatrix(self.rows.where(condition), self.samples)

    def select_samples(self, samples: Sequence[str]) -> RegionMatrix:
        """Select the given samples, in the given order."""
        return RegionMatrix(
            self.rows.withColumn("rates", self.rates_of(samples)), tuple(samples)
        )

    def materialized(self) -> RegionMatrix:
        """Materialize the matrix so that it can be reused without recomputation."""
        return RegionMatrix(materialize(self.rows), self.samples)

    def tissue_means(self) -> RegionMatrix:
        """Return a matrix of mean non-null rates with one column per label, in label order."""
        samples_by_tissue = group_samples_by_tissue(self.samples)
        tissue_indices = [
            [self._positions[sample] for sample in group]
            for group in samples_by_tissue.values()
        ]
        index_groups = literal_array(tissue_indices, "array<int>")

        def group_rates_by_tissue(rates: Column) -> Column:
            return F.transform(
                index_groups,
                lambda group: F.array_compact(F.transform(group, lambda i: rates[i])),
            )

        means = F.transform(
            bind_once("rates", group_rates_by_tissue), lambda values: array_mean(values)
        )
        return RegionMatrix(
            self.rows.withColumn("rates", means), tuple(samples_by_tissue)
        )

    def profiles(self) -> DataFrame:
        """Return the rows with a ``profile`` vector for distance computation, filling nulls with 0."""
        return self.rows.withColumn(
            "profile", F.expr("transform(rates, r -> coalesce(r, 0D))")
        )

    def cells(self) -> DataFrame:
        """Explode to long format: one row per region and sample, including missing values.

        ``rates`` is replaced by ``sample_ord``, ``meth_rate``, ``sample_id`` and ``label``.
        """
        passthrough_columns = [name for name in self.rows.columns if name != "rates"]
        position = F.col("sample_ord")
        return self.rows.select(
            *passthrough_columns, F.posexplode("rates").alias("sample_ord", "meth_rate")
        ).withColumns(
            {
                "sample_id": literal_array(self.samples, "string")[position],
                "label": literal_array(map(label_of, self.samples), "string")[position],
                "sample_ord": position.cast("bigint"),
            }
        )

    def wide(self) -> DataFrame:
        """Return one column per sample, named after it. Column names must be unique, ignoring case."""
        name_counts = Counter(name.lower() for name in (*REGION_COLUMNS, *self.samples))
        conflicting_names = [
            sample for sample in self.samples if name_counts[sample.lower()] > 1
        ]
        if conflicting_names:
            raise ValueError(
                f"These sample names clash as column names: {conflicting_names}"
            )
        columns = (
            f"rates[{i}] AS {_quote_identifier(sample)}"
            for i, sample in enumerate(self.samples)
        )
        return self.rows.selectExpr(*REGION_COLUMNS, *columns)


def with_sample_columns(df: DataFrame, samples: Sequence[str]) -> DataFrame:
    """Filter to the given samples and add ``sample_ord`` (index in ``samples``) and ``label``."""
    if len(samples) > MAX_SAMPLES:
        raise ValueError(f"Found more than {MAX_SAMPLES:,} samples.")
    lookup_df = create_local_table(
        df.sparkSession,
        (
            (sample, position, label_of(sample))
            for position, sample in enumerate(samples)
        ),
        "sample_id string, sample_ord int, label string",
    )
    return df.join(F.broadcast(lookup_df), "sample_id")


def align_to_regions(
    rates: DataFrame, regions: DataFrame, samples: Sequence[str] | None = None
) -> RegionMatrix:
    """Build the matrix of ``rates`` over the valid intervals in ``regions``.

    Every sample in ``samples`` gets a column, even if it has no rates. By default, all samples
    found in ``rates`` are used.
    """
    if samples is None:
        rates = materialize_table(rates)
        samples = collect_sample_ids(rates)
    return RegionMatrix.from_rates(
        rates, regions.where(is_valid(REGION_COLUMNS)), samples
    )


def build_cohort_matrix(
    sites: DataFrame,
    regions: DataFrame,
    mode: str = "rate",
    samples: Sequence[str] | None = None,
) -> RegionMatrix:
    """Build the dense matrix from site calls, aggregating sites before combining samples."""
    return align_to_regions(region_rates(sites, regions, mode), regions, samples)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sparse_to_dense(n_samples: int) -> Column:
    """Convert sorted sparse ``entries`` to a dense array, filling the gap before each with nulls."""

    def pad_with_nulls(entry: Column, index: Column) -> Column:
        previous_ord = F.coalesce(F.get("entries", index - 1)["sample_ord"], F.lit(-1))
        padding = F.array_repeat(
            F.lit(None).cast("double"), entry["sample_ord"] - previous_ord - 1
        )
        return F.concat(padding, F.array(entry["rate"]))

    return F.slice(F.flatten(F.transform("entries", pad_with_nulls)), 1, n_samples)
