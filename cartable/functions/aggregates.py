"""Conditional and weighted aggregates. All support map-side partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    lit,
    try_divide,
    when,
)


def sum_if(condition: Column, value: str | Column) -> Column:
    """Sum `value` over the rows that meet `condition`, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, _to_column(value))), lit(0))


def varies(value: str | Column) -> Column:
    """Return whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def weighted_sum(value: str | Column, weight: str | Column) -> Column:
    """Sum `value`, counting each row `weight` times."""
    return F.sum(_to_column(value) * _to_column(weight).cast("long"))


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """Return the weighted mean of `value`, or null if the total weight is zero or null."""
    return try_divide(
        F.sum(_to_column(value).cast("double") * _to_column(weight)), F.sum(weight)
    )


def stable_weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """Like `weighted_mean`, but return the exact value, with no rounding error, when all values are equal."""
    return when(varies(value), weighted_mean(value, weight)).otherwise(F.min(value))


def weighted_covariance(
    x: str | Column, y: str | Column, weight: str | Column
) -> Column:
    """Return the weighted population covariance, exactly 0 if either column is constant. Weights must be positive.

    Sums of squares lose precision far from zero, and Spark's numerically stable `covar_pop` is unweighted. This uses
    two unweighted covariances instead: sum(w(x - mx)(y - my)) / n = cov(wx, y) - mx cov(w, y), for weighted means mx, my.
    """
    weighted_x = _to_column(x).cast("double") * _to_column(weight)
    scaled_covariance = covar_pop(weighted_x, y) - weighted_mean(x, weight) * covar_pop(
        weight, y
    )
    return when(varies(x) & varies(y), scaled_covariance / avg(weight)).otherwise(0.0)


def weighted_variance(value: str | Column, weight: str | Column) -> Column:
    """Return the population variance for positive weights: never negative, and exactly 0 for a constant column."""
    return greatest(weighted_covariance(value, value, weight), lit(0.0))


def _to_column(value: str | Column) -> Column:
    return col(value) if isinstance(value, str) else value
