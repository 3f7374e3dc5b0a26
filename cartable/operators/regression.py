"""Closed-form least squares. Spark aggregates the moments, and the driver solves the small linear system."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    get,
    posexplode,
    var_pop,
    when,
)

from cartable.functions.aggregates import sum_if, varies

# Components with less than this fraction of the variance are treated as numerical noise.
RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearFit:
    """A linear regression result. Only `row_count` is set when there is no unique solution."""

    row_count: int
    intercept: float | None = None
    slopes: Mapping[str, float] | None = None
    r_squared: float | None = None


def fit_ols(df: DataFrame, target: str, features: Sequence[str]) -> LinearFit:
    """Fit ordinary least squares with an intercept in one pass. `r_squared` is None for a constant target."""
    columns = [*features, target]
    upper_indices = np.triu_indices(len(columns))
    covariances = (
        var_pop(columns[i]) if i == j else covar_pop(columns[i], columns[j])
        for i, j in zip(*upper_indices)
    )
    moments = df.agg(
        count("*").alias("rows"),
        array(*map(F.sum, columns)).alias("sums"),
        array(*map(varies, columns)).alias("varies"),
        array(*covariances).alias("covariances"),
    ).first()
    if not all(moments.varies[:-1]):
        return LinearFit(moments.rows)

    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = moments.covariances
    feature_std = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(feature_std, feature_std)
    if np.linalg.eigvalsh(correlation)[0] < RANK_TOLERANCE:
        return LinearFit(moments.rows)

    target_varies = moments.varies[-1]
    target_covariance = (
        covariance[:-1, -1] if target_varies else np.zeros(len(features))
    )
    slopes = np.linalg.solve(correlation, target_covariance / feature_std) / feature_std
    return LinearFit(
        moments.rows,
        intercept=float(moments.sums[-1] - slopes @ moments.sums[:-1]) / moments.rows,
        slopes=dict(zip(features, slopes.tolist())),
        r_squared=(
            float(slopes @ target_covariance / covariance[-1, -1])
            if target_varies
            else None
        ),
    )


def fit_fixed_effects_slope(
    df: DataFrame,
    x: str,
    y: str,
    group_col: str,
    period_col: str,
    periods: Sequence[int],
) -> float | None:
    """Estimate the slope of `y` on `x` with group and period fixed effects. Return None if it is not identified.

    Groups may have high cardinality, but `periods`, which lists every value of `period_col`, must be small.
    Demeaning within each group removes the group effects. That leaves a regression on x and one indicator per
    period (Frisch-Waugh-Lovell), whose normal equations have one row per period. No iteration is needed.
    """
    if not periods:
        return None
    period_sums_df = _aggregate_demeaned_sums(
        df, x, y, group_col, [col(period_col) == period for period in periods]
    )
    _, xx, xy, x_sums, y_sums, cooccurrence = map(
        np.array, zip(*sorted(period_sums_df.collect()))
    )

    # Within a group the indicators sum to a constant, so each row of their demeaned Gram matrix sums to zero.
    np.fill_diagonal(cooccurrence, 0.0)
    gram_matrix = np.diag(cooccurrence.sum(axis=1)) - cooccurrence
    period_effects = (
        np.linalg.pinv(gram_matrix, rcond=RANK_TOLERANCE, hermitian=True) @ x_sums
    )
    residual_xx = xx.sum() - period_effects @ x_sums
    if not xx.any() or residual_xx <= RANK_TOLERANCE * xx.sum():
        return None
    return float((xy.sum() - period_effects @ y_sums) / residual_xx)


def _aggregate_demeaned_sums(
    df: DataFrame, x: str, y: str, group_col: str, period_conditions: Sequence[Column]
) -> DataFrame:
    """Aggregate the deviations of `x` and `y` from their group means into one row per period.

    `xx` and `xy` are the period's contributions to the sums of squares and cross-products, and `x` and `y` are
    its summed deviations. `shared` holds its within-group co-occurrence with each period, weighted by inverse
    group size.
    """
    group_stats_df = df.groupBy(group_col).agg(
        count("*").alias("size"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        when(varies(x), var_pop(x)).otherwise(0.0).alias("variance"),
        covar_pop(x, y).alias("covariance"),
        array(*map(count_if, period_conditions)).alias("counts"),
        array(*(sum_if(condition, x) for condition in period_conditions)).alias(
            "sums_x"
        ),
        array(*(sum_if(condition, y) for condition in period_conditions)).alias(
            "sums_y"
        ),
    )
    group_periods_df = group_stats_df.select(
        "*", posexplode("counts").alias("place", "n")
    )
    n = col("n").cast("double")
    return group_periods_df.groupBy("place").agg(
        F.sum(n * col("variance")).alias("xx"),
        F.sum(n * col("covariance")).alias("xy"),
        F.sum(get("sums_x", "place") - n * col("mean_x")).alias("x"),
        F.sum(get("sums_y", "place") - n * col("mean_y")).alias("y"),
        array(
            *(
                F.sum(n * get("counts", i) / col("size"))
                for i in range(len(period_conditions))
            )
        ).alias("shared"),
    )
