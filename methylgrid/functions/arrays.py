"""Array expressions whose query plan size does not grow with the number of samples."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in a single call regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer inlines column expressions even into lambda bodies, where they would be
    re-evaluated for every element, making the per-row cost quadratic in the number of samples.
    """
    return F.transform(F.array(value), func)[0]


def array_take(values: Column, positions: Iterable[int]) -> Column:
    """Select elements by zero-based position, in the given order; null if out of bounds."""
    indices = literal_array(positions, "int")
    return bind_once(values, lambda arr: F.transform(indices, lambda i: F.get(arr, i)))


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array that contains no nulls."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array that contains no nulls, or null if it is empty."""
    return F.try_divide(array_sum(values), F.size(values))


def fill_with_mean(values: Column | str) -> Column:
    """Replace nulls with the mean of the non-null elements, or with 0 if all are null."""
    mean = F.coalesce(array_mean(F.array_compact(values)), F.lit(0.0))
    return bind_once(
        mean,
        lambda fill_value: F.transform(values, lambda x: F.coalesce(x, fill_value)),
    )


def mean_center(values: Column | str) -> Column:
    """Subtract the mean of the non-null elements from each element; nulls become 0."""

    def subtract_mean(mean: Column) -> Column:
        return F.transform(values, lambda x: F.coalesce(x - mean, F.lit(0.0)))

    return bind_once(array_mean(F.array_compact(values)), subtract_mean)


def sum_of_squares(values: Column | str) -> Column:
    """Return the squared L2 norm of an array that contains no nulls."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)
