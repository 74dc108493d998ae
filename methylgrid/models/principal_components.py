"""Principal component analysis (PCA) of the samples, with regions as features."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.functions.arrays import mean_center, sum_of_squares
from methylgrid.functions.labels import label_of
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.runtime import create_local_table, materialize

_SCORES_SCHEMA = (
    "sample_id string, component int, label string, score double, variance_share double"
)
# Singular values below this fraction of the largest are treated as rounding error.
_ZERO_TOLERANCE = 1e-6
# Spark computes a full SVD from the Gram matrix in one pass, but iterates for a few components.
_MAX_SINGLE_PASS_SAMPLES = 1024


def compute_principal_components(
    matrix: RegionMatrix, n_components: int = 3
) -> DataFrame:
    """Return each sample's ``score`` on the leading components, with their ``variance_share``.

    Values are centred on the region mean, and missing cells are imputed with that mean. Regions
    remain the rows of the distributed matrix, so the scores are its scaled right singular vectors,
    with one value per sample and component. Each component's sign is chosen so that its
    largest-magnitude score is positive.
    """
    spark = matrix.rows.sparkSession
    variable_regions = matrix.rows.where(F.array_min("rates") < F.array_max("rates"))
    centred = materialize(variable_regions.select(mean_center("rates").alias("values")))
    total_sum_of_squares = centred.agg(F.sum(sum_of_squares("values"))).first()[0]
    if not total_sum_of_squares:
        return create_local_table(spark, [], _SCORES_SCHEMA)

    vectors = centred.select(array_to_vector("values").alias("values"))
    n_samples = len(matrix.samples)
    n_singular_values = (
        n_samples if n_samples <= _MAX_SINGLE_PASS_SAMPLES else n_components
    )
    row_matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors))
    svd = row_matrix.computeSVD(n_singular_values, rCond=_ZERO_TOLERANCE)
    rows = []
    for index, singular_value in enumerate(svd.s.toArray()[:n_components].tolist()):
        singular_vector = svd.V.toArray()[:, index]
        scores = (
            singular_vector
            * singular_value
            * (1 if singular_vector[abs(singular_vector).argmax()] > 0 else -1)
        )
        rows += [
            (
                sample,
                index + 1,
                label_of(sample),
                score,
                singular_value**2 / total_sum_of_squares,
            )
            for sample, score in zip(matrix.samples, scores.tolist(), strict=True)
        ]
    return create_local_table(spark, rows, _SCORES_SCHEMA)
