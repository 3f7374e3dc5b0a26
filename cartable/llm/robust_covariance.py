"""Minimum covariance determinant (MCD) estimation for many groups at once, using DataFrame operations.

Implements the concentration step of Rousseeuw and Van Driessen (1999) with deterministic initialisation. A variance
floor (Boudt et al., 2020) keeps the covariance matrix invertible when a feature is constant across most points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    struct,
    transform,
    when,
)

from cartable.llm.corpus import prepare_join_side

BINS_PER_DOUBLING = 32
# Convergence threshold: stop when no group's log-determinant changes by more than this.
TOLERANCE = 0.01


def fit_robust_covariance(
    points: DataFrame, std_floors: Sequence[float], support: float, max_steps: int
) -> DataFrame:
    """Fit an MCD estimate per group from rows of `group` and `point` (an array).

    Returns each `group` with its `centre` and flattened `precision` matrix, computed from the fraction `support` of
    its points whose covariance has the smallest determinant. `std_floors` are per-feature standard deviations whose
    squares are added to the variances. Each iteration scans the points once without sorting them.
    """
    estimates = prepare_join_side(
        _invert_covariance(
            _initialise_from_quartiles(points, std_floors), len(std_floors)
        )
    )
    for _ in range(max_steps):
        estimates = prepare_join_side(
            _invert_covariance(
                _run_concentration_step(
                    points.join(estimates, "group"), std_floors, support
                ),
                len(std_floors),
            )
        )
        if estimates.filter(
            F.abs(col("log_determinant") - col("previous")) > TOLERANCE
        ).isEmpty():
            break
    return estimates.select("group", "centre", "precision")


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `point` from `centre`, given the `precision` matrix."""
    offsets = [f"(point[{i}] - centre[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * {offsets[i]} * {offsets[j]} * precision[{i * dimensions + j}]"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return greatest(expr(" + ".join(terms)), lit(0.0))


def chi_square_cdf(x: float, dof: int) -> float:
    """Return the chi-square CDF with `dof` degrees of freedom at `x`, which must be positive."""
    shape, half_x = dof / 2, x / 2
    total = 0.0
    for index in count():
        term = math.exp(
            (shape + index) * math.log(half_x) - half_x - math.lgamma(shape + index + 1)
        )
        total += term
        if index > half_x and term < 1e-17:
            return total


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) with `dof` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _initialise_from_quartiles(
    points: DataFrame, std_floors: Sequence[float]
) -> DataFrame:
    """Initialise centres from medians and variances from the IQR (1.349 standard deviations for normal data)."""
    axes = range(len(std_floors))
    quartiles = points.groupBy("group").agg(
        *(
            percentile_approx(col("point")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
            for i in axes
        )
    )
    variances = [
        f"pow((q{i}[2] - q{i}[0]) / 1.349, 2) + {std_floors[i] ** 2}D" for i in axes
    ]
    covariance_exprs = (
        variances[i] if i == j else "0D" for i, j in product(axes, axes)
    )
    return quartiles.select(
        "group",
        array(*(col(f"q{i}")[1] for i in axes)).alias("centre"),
        array(*map(expr, covariance_exprs)).alias("covariance"),
        lit(math.inf).alias("previous"),
    )


def _run_concentration_step(
    points: DataFrame, std_floors: Sequence[float], support: float
) -> DataFrame:
    """Recompute the mean and covariance from the points closest to the current estimate.

    Moments are aggregated in narrow distance bins. The closest bins get full weight and the bin at the `support`
    cutoff gets partial weight, so ties in distance are treated equally.
    """
    axes = range(len(std_floors))
    moments = {f"m{i}": f"point[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    distance_bin = floor(
        log2(1 + squared_mahalanobis_distance(len(std_floors))) * BINS_PER_DOUBLING
    ).alias("bin")
    bins = points.groupBy(
        "group", col("log_determinant").alias("previous"), distance_bin
    ).agg(
        F.count("*").alias("points"),
        *(expr(f"avg({value}) AS {name}") for name, value in moments.items()),
    )
    group_window = Window.partitionBy("group")
    preceding_count = F.sum("points").over(group_window.orderBy("bin")) - col("points")
    weight = least(
        "points", F.sum("points").over(group_window) * support - preceding_count
    )
    means = (
        bins.withColumn("weight", weight)
        .filter("weight > 0")
        .groupBy("group", "previous")
        .agg(
            *(expr(f"sum(weight * {name}) / sum(weight) AS {name}") for name in moments)
        )
    )
    # Correct for truncation: using only the closest points underestimates the covariance of a normal distribution.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, len(std_floors)), len(std_floors) + 2
    )
    covariance_exprs = (
        f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j}) * {consistency_factor}D + {std_floors[i] ** 2 if i == j else 0}D"
        for i, j in product(axes, axes)
    )
    centre = array(*(f"m{i}" for i in axes))
    return means.select(
        "group",
        centre.alias("centre"),
        array(*map(expr, covariance_exprs)).alias("covariance"),
        "previous",
    )


def _invert_covariance(estimates: DataFrame, dimensions: int) -> DataFrame:
    """Replace `covariance` with its inverse (`precision`) and `log_determinant` using Gauss-Jordan elimination."""

    def eliminate(state: Column, axis: Column) -> Column:
        matrix = state["precision"]
        pivot = matrix[axis * (dimensions + 1)]

        def update_entry(value: Column, index: Column) -> Column:
            row = (index / dimensions).cast("int")
            column = index % dimensions
            return (
                when((row == axis) & (column == axis), 1 / pivot)
                .when(row == axis, value / pivot)
                .when(column == axis, -value / pivot)
                .otherwise(
                    value
                    - matrix[row * dimensions + axis]
                    * matrix[axis * dimensions + column]
                    / pivot
                )
            )

        return build_state(
            transform(matrix, update_entry), state["log_determinant"] + log(pivot)
        )

    def build_state(matrix: Column, log_determinant: Column) -> Column:
        return struct(
            matrix.alias("precision"), log_determinant.alias("log_determinant")
        )

    inverse = aggregate(
        lit(list(range(dimensions))),
        build_state(col("covariance"), lit(0.0)),
        eliminate,
    )
    return estimates.select("group", "centre", "previous", inline(array(inverse)))
