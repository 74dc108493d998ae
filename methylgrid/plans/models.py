"""Atlas models: permutation tests, PCA, imputation, tissue classification and deconvolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.functions.intervals import REGION_COLUMNS
from methylgrid.functions.labels import tissue_label
from methylgrid.models.classifier import TissueClassifier
from methylgrid.models.deconvolution import estimate_fractions
from methylgrid.models.imputation import impute_cells
from methylgrid.models.permutation import permutation_test
from methylgrid.models.principal_components import compute_principal_components
from methylgrid.operators.cleaning import (
    apply_cleaning_steps,
    drop_excluded_samples,
    keep_autosomes,
)
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.options import DEFAULT_RULE, MarkerRule
from methylgrid.runtime import new_scratch_path
from methylgrid.sources.matrix_file import write_matrix
from methylgrid.sources.rate_files import distinct_records
from methylgrid.sources.sheets import select_usable_rows
from methylgrid.sources.tables import read_atlas, read_sheet, read_table


def contrast_permutation_test(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Test the significance of each cleaned region's contrast by permuting tissue labels."""
    return permutation_test(
        apply_cleaning_steps(read_atlas(spark, data_dir), rule), rule
    )


def sample_principal_components(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Project samples onto the top three principal components to reveal tissues and outliers."""
    return compute_principal_components(
        apply_cleaning_steps(read_atlas(spark, data_dir), rule)
    )


def impute_missing_rates(
    spark: SparkSession,
    data_dir: str,
    rule: MarkerRule = DEFAULT_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a prediction for every cleaned cell and write the imputed matrix as text."""
    cleaned = apply_cleaning_steps(read_atlas(spark, data_dir), rule)
    cells = impute_cells(cleaned)
    imputed_rates = cells.select(
        "sample_id", *REGION_COLUMNS, F.col("filled_rate").alias("meth_rate")
    )
    imputed_matrix = RegionMatrix.from_rates(
        imputed_rates, cleaned.rows, cleaned.samples
    )
    write_matrix(
        imputed_matrix, output_dir or new_scratch_path(spark, "completed-matrix")
    )
    return cells


def classify_tissue(
    spark: SparkSession,
    data_dir: str,
    rule: MarkerRule = DEFAULT_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each new sample's predicted tissue label alongside its stated label.

    A classifier is trained on the atlas and saved, unless ``output_dir`` already contains one.
    """
    model_dir = output_dir or new_scratch_path(spark, "tissue-model")
    if not TissueClassifier.is_stored(spark, model_dir):
        TissueClassifier.fit(
            drop_excluded_samples(read_atlas(spark, data_dir), rule)
        ).save(model_dir)
    records = distinct_records(read_table(spark, data_dir, "rate_records"))
    predictions = TissueClassifier.load(spark, model_dir).predict(records, "file_path")
    sample_predictions = select_usable_rows(read_sheet(spark, data_dir, "rates")).join(
        predictions, "file_path"
    )
    stated_label = tissue_label().alias("stated_label")
    return sample_predictions.select(
        "sample_id", stated_label, "n_regions", "predicted_label", "confidence"
    )


def tissue_fractions(
    spark: SparkSession, data_dir: str, rule: MarkerRule = DEFAULT_RULE
) -> DataFrame:
    """Deconvolve each rate file, such as a plasma sample, into atlas tissue fractions."""
    reference_atlas = drop_excluded_samples(
        keep_autosomes(read_atlas(spark, data_dir)), rule
    )
    records = distinct_records(read_table(spark, data_dir, "rate_records"))
    return estimate_fractions(records, reference_atlas, "file_path")
