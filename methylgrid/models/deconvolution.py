"""Estimate the tissue composition of a mixed sample, such as plasma."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.functions.arrays import literal_array
from methylgrid.functions.intervals import REGION_COLUMNS
from methylgrid.operators.matrix import RegionMatrix
from methylgrid.operators.vectors import to_matrix
from methylgrid.runtime import materialize

_TOLERANCE = 1e-13


def estimate_fractions(
    rates: DataFrame, matrix: RegionMatrix, id_col: str = "sample_id"
) -> DataFrame:
    """Estimate each sample's ``fraction`` of every label as a least-squares mix of tissue means.

    Only regions where every tissue has a mean are used. Because the fractions sum to 1, the squared
    error is a quadratic form given by the Gram matrix of the per-tissue errors. Spark aggregates
    this matrix over the regions, leaving a small problem per sample with one unknown per tissue.
    """
    tissue_means = matrix.tissue_means()
    n_tissues = len(tissue_means.samples)
    if not n_tissues:
        raise ValueError("There are no samples to take tissue profiles from.")

    @F.arrow_udf("struct<fractions: array<double>, squared_error: double>")
    def fit_mixture(gram_matrices: pa.Array) -> pa.Array:
        fits = []
        for gram in to_matrix(gram_matrices).reshape(-1, n_tissues, n_tissues):
            fractions = minimise_on_simplex(gram)
            squared_error = max(0.0, fractions @ gram @ fractions)
            fits.append({"fractions": fractions, "squared_error": squared_error})
        return pa.array(fits)

    return (
        materialize(_compute_error_gram_matrices(rates, tissue_means, id_col))
        .withColumn("fit", fit_mixture("form"))
        .select("*", F.posexplode("fit.fractions").alias("tissue", "fraction"))
        .select(
            id_col,
            literal_array(tissue_means.samples, "string")[F.col("tissue")].alias(
                "label"
            ),
            "n_regions",
            "fraction",
            F.sqrt(F.col("fit.squared_error") / F.col("n_regions")).alias("rmse"),
        )
    )


def _compute_error_gram_matrices(
    rates: DataFrame, tissue_means: RegionMatrix, id_col: str
) -> DataFrame:
    """Return each sample's ``n_regions`` and row-major Gram matrix of tissue errors (``form``)."""
    complete_regions = tissue_means.rows.where(tissue_means.n_missing() == 0)
    errors = F.transform("rates", lambda mean: mean - F.col("meth_rate"))
    products_sql = ", ".join(
        f"sum(error * errors[{i}])" for i in range(len(tissue_means.samples))
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct("tissue", "products")))
    return (
        rates.where(F.col("meth_rate").isNotNull())
        .join(complete_regions, list(REGION_COLUMNS))
        .select(id_col, errors.alias("errors"))
        .select("*", F.posexplode("errors").alias("tissue", "error"))
        .groupBy(id_col, "tissue")
        .agg(
            F.count("*").alias("n_regions"),
            F.expr(f"array({products_sql})").alias("products"),
        )
        .groupBy(id_col, "n_regions")
        .agg(F.flatten(sorted_rows["products"]).alias("form"))
    )


def minimise_on_simplex(gram: np.ndarray) -> np.ndarray:
    """Return non-negative weights that sum to 1 and minimise ``w @ gram @ w`` (Wolfe 1976)."""
    gram = gram / (gram.diagonal().max() or 1.0)
    weights = np.eye(len(gram))[gram.diagonal().argmin()]
    while True:
        gradient = gram @ weights
        active = weights > 0
        active[gradient.argmin()] = True
        candidate = _solve_active_set(gram, weights, active)
        if candidate @ gram @ candidate > weights @ gradient - _TOLERANCE:
            return weights
        weights = candidate


def _solve_active_set(
    gram: np.ndarray, weights: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Step towards the optimum over the active set, removing tissues whose weight reaches 0."""
    while True:
        system = gram[np.ix_(active, active)] + 1
        solution = np.zeros(len(gram))
        solution[active] = np.linalg.lstsq(system, np.ones(len(system)))[0]
        solution /= solution.sum()
        infeasible = np.flatnonzero(solution < 0)
        if not len(infeasible):
            return solution
        step_sizes = weights[infeasible] / (weights[infeasible] - solution[infeasible])
        weights = (weights + step_sizes.min() * (solution - weights)).clip(0)
        active[infeasible[step_sizes.argmin()]] = False
