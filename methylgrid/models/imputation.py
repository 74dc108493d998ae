"""Impute matrix cells from the other samples in the same region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_COLUMNS
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.operators.tiles import hash_to_chunk
from methylgrid.runtime import materialize_table

# Replicate counts at or above this cap share one model.
_REPLICATE_COUNT_CAP = 3
# Ridge penalties that shrink the replicate weight towards 1 and the sample offset towards 0.
_REPLICATE_WEIGHT_PRIOR = 0.1
_OFFSET_PRIOR = 50.0
_FALLBACK_RATE = 0.5


def impute_cells(matrix: RegionMatrix, n_folds: int = 5) -> DataFrame:
    """Return every cell with a ``predicted_rate`` in [0, 1] and a ``filled_rate``.

    ``filled_rate`` is the observed rate if present, and the prediction otherwise. A prediction
    shifts the consensus of the other tissues towards the mean of the sample's replicates. The
    replicate weight and the sample's offset are fitted by ridge regression per sample and replicate
    count. There is no target leakage: each cell is excluded from both means, and its coefficients
    are fitted on the other folds of regions. The error on observed cells is therefore an
    out-of-sample measure of accuracy.
    """
    cells = materialize_table(
        _add_predictors(matrix).withColumn(
            "fold", hash_to_chunk(REGION_COLUMNS, n_folds)
        )
    )
    coefficients = _fit_out_of_fold(cells)
    predicted = F.col("consensus") + F.col("offset") + F.col("trust") * F.col("pull")
    return (
        cells.join(coefficients, ["sample_id", "n_replicates", "fold"])
        .withColumn(
            "predicted_rate", F.least(F.greatest(predicted, F.lit(0.0)), F.lit(1.0))
        )
        .withColumn("filled_rate", F.coalesce("meth_rate", "predicted_rate"))
        .select(
            "sample_id", *REGION_COLUMNS, "meth_rate", "predicted_rate", "filled_rate"
        )
    )


def _leave_one_out(aggregate: Column, excluded: Column, window: WindowSpec) -> Column:
    return F.coalesce(aggregate.over(window), F.lit(0.0)) - F.coalesce(
        excluded, F.lit(0.0)
    )


def _add_predictors(matrix: RegionMatrix) -> DataFrame:
    """Add ``consensus`` (mean of the other tissues) and ``pull`` (replicate mean - consensus)."""
    region_window = Window.partitionBy(*REGION_COLUMNS)
    tissue_window = Window.partitionBy(*REGION_COLUMNS, "label")
    rate, weight = F.col("meth_rate"), F.col("weight")
    is_present = rate.isNotNull().cast("int")
    n_replicates = F.count(rate).over(tissue_window) - is_present

    def sum_over_other_tissues(value: Column) -> Column:
        return _leave_one_out(
            F.sum(value), F.sum(value).over(tissue_window), region_window
        )

    # The weights of a tissue's non-null samples sum to 1, so all tissues contribute equally.
    sample_weight = F.try_divide(is_present, F.count(rate).over(tissue_window))
    weighted_cells = matrix.cells().withColumn("weight", sample_weight)
    n_other_tissues = F.rint(sum_over_other_tissues(weight))
    means = weighted_cells.withColumns(
        {
            "n_replicates": F.least(n_replicates, F.lit(_REPLICATE_COUNT_CAP)),
            "replicates": F.try_divide(
                _leave_one_out(F.sum(rate), rate, tissue_window), n_replicates
            ),
            "others": F.try_divide(
                sum_over_other_tissues(rate * weight), n_other_tissues
            ),
        }
    )
    consensus = F.coalesce("others", "replicates", F.lit(_FALLBACK_RATE))
    return means.select(
        "sample_id",
        *REGION_COLUMNS,
        rate,
        "n_replicates",
        consensus.alias("consensus"),
        F.coalesce(F.col("replicates") - consensus, F.lit(0.0)).alias("pull"),
    )


def _fit_out_of_fold(cells: DataFrame) -> DataFrame:
    """Fit the slope (``trust``) and intercept (``offset``) per sample, replicate count and fold.

    Each fold's coefficients are fitted on the other folds only.
    """
    y = F.col("meth_rate") - F.col("consensus")
    x = F.when(y.isNotNull(), F.col("pull"))
    terms = {
        "n": F.count(y),
        "x": F.sum(x),
        "y": F.sum(y),
        "xx": F.sum(x * x),
        "xy": F.sum(x * y),
    }
    model_window = Window.partitionBy("sample_id", "n_replicates")
    out_of_fold_sums = (
        cells.groupBy("sample_id", "n_replicates", "fold")
        .agg(*(term.alias(name) for name, term in terms.items()))
        .withColumns(
            {
                name: _leave_one_out(F.sum(name), F.col(name), model_window)
                for name in terms
            }
        )
    )
    n = F.col("n") + _OFFSET_PRIOR
    xx = F.col("xx") + _REPLICATE_WEIGHT_PRIOR
    xy = F.col("xy") + _REPLICATE_WEIGHT_PRIOR
    slope = (n * xy - F.col("x") * F.col("y")) / (n * xx - F.col("x") ** 2)
    intercept = (F.col("y") - slope * F.col("x")) / n
    return out_of_fold_sums.select(
        "sample_id",
        "n_replicates",
        "fold",
        slope.alias("trust"),
        intercept.alias("offset"),
    )
