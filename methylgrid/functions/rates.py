"""Expressions for methylation rates and read counts. A missing rate is always null, never NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(rate: Column | str = "meth_rate") -> Column:
    """Return the rate, or null if it is NaN or infinite."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    # Spark orders NaN above infinity, so this one comparison excludes both.
    return F.when(F.abs(rate) < math.inf, rate)


def depth() -> Column:
    """Return the read depth (methylated plus unmethylated reads), treating null counts as 0."""
    return F.coalesce("meth_count", F.lit(0)) + F.coalesce("unmeth_count", F.lit(0))


def total(count_col: Column | str) -> Column:
    """Aggregate: sum a count column, returning 0 instead of null if there are no values."""
    return F.coalesce(F.sum(count_col), F.lit(0))


def mean_rate() -> Column:
    """Aggregate: combine partial sums into the unweighted mean of finite site rates, unscaled."""
    return F.try_divide(F.sum("rate_sum"), F.sum("n_rates"))


def methylation_rate(methylated: Column, unmethylated: Column) -> Column:
    """Return methylated reads divided by total reads, or 0 if the total is not positive."""
    total_reads = methylated.cast("double") + unmethylated
    return F.when(total_reads > 0, methylated / total_reads).otherwise(0.0)


def pooled_rate() -> Column:
    """Aggregate: return the methylated fraction of all reads in the group."""
    return methylation_rate(total("meth_count"), total("unmeth_count"))


def direction(difference: Column) -> Column:
    """Label the target tissue as ``higher`` or ``lower`` than the other tissues."""
    return F.when(difference > 0, "higher").otherwise("lower")
