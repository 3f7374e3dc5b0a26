"""Exact ranks and quantiles per group, computed from a histogram to avoid sorting each group's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, struct, when

# A group's distinct values are distributed across tasks in intervals of this width.
INTERVAL_WIDTH = 1 / 64


def with_cumulative_weight(
    histogram_df: DataFrame, by: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add `weight_below`, the cumulative weight of the group's lower values, and `weight_total`, the group total.

    The input has one row per group and value. The running sum is computed within each narrow value interval
    and then across the interval totals, so no task has to hold all of a group's distinct values.
    """
    binned_df = histogram_df.withColumn(
        "_interval", floor(col(value_col) / INTERVAL_WIDTH)
    )
    interval_totals_df = binned_df.groupBy(*by, "_interval").agg(
        F.sum(weight_col).alias(weight_col)
    )
    group_window = Window.partitionBy(*by)
    # Struct comparison treats null fields as equal, so the join preserves groups with null keys.
    join_key = struct(*by, "_interval").alias("_place")
    offsets_df = interval_totals_df.select(
        join_key,
        (
            F.sum(weight_col).over(group_window.orderBy("_interval")) - col(weight_col)
        ).alias("_start"),
        F.sum(weight_col).over(group_window).alias("weight_total"),
    )
    local_weight_below = F.sum(weight_col).over(
        Window.partitionBy("_place").orderBy(value_col)
    ) - col(weight_col)
    return (
        binned_df.select("*", join_key)
        .join(offsets_df, "_place")
        .select(
            *histogram_df.columns,
            (col("_start") + local_weight_below).alias("weight_below"),
            "weight_total",
        )
    )


def exact_quantile(value_col: str, quantile: float) -> Column:
    """Aggregate `with_cumulative_weight` output to the interpolated value at position `quantile * (n - 1)`."""

    def get_value_at(position: Column) -> Column:
        return F.max(when(col("weight_below") <= position, col(value_col)))

    position = (col("weight_total") - 1) * quantile
    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    return lower + F.max(position - floor(position)) * (upper - lower)
