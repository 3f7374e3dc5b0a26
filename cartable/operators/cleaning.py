"""Null filtering and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, nanvl, struct

from cartable.functions.rows import any_of
from cartable.functions.text import concat_matching_names
from cartable.operators.conform import column


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns` (default: all). Empty strings do not count as missing.

    Unlike `dropna`, this builds one predicate per column, which can be pushed down to the file scan.
    """
    return df.filter(~any_of(_build_null_checks(df, columns).values()))


def get_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows that `drop_incomplete_rows` drops, listing their null or NaN columns in `null_columns`."""
    null_checks = _build_null_checks(df, columns)
    return df.filter(any_of(null_checks.values())).withColumn(
        "null_columns", concat_matching_names(null_checks)
    )


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Return the `key` and `order_by` columns of the highest-ranked row per key, or the lowest with `F.min`.

    Nulls rank lowest. This uses an aggregation rather than a window, so each task reduces a hot key to a
    single row before the shuffle.
    """
    return (
        df.groupBy(*key)
        .agg(agg_func(struct(*order_by)).alias("_kept"))
        .select(*key, "_kept.*")
    )


def _build_null_checks(
    df: DataFrame, columns: Sequence[str] | None
) -> dict[str, Column]:
    dtypes = dict(df.dtypes)
    return {
        name: isnull(
            nanvl(column(name), lit(None))
            if dtypes[name] in ("float", "double")
            else column(name)
        )
        for name in (df.columns if columns is None else columns)
    }
