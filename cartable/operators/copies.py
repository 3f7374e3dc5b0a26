"""Represent duplicate rows as a single row with a `copies` count.

Joins on names fan out rows without adding information. Storing the multiplicity as a count lets
aggregations use it as a weight; the rows are expanded only when a table has to contain the duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, explode, least, lit, sequence, sqrt

from cartable.operators.conform import column
from cartable.session import get_shuffle_partitions

COPIES_COLUMN = "copies"

# Rows with up to this many copies are expanded without a shuffle, so no task grows by more than this factor.
MAX_COPIES_IN_PLACE = 64


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count. Nulls compare as equal."""
    return df.groupBy(*map(column, df.columns)).agg(count("*").alias(COPIES_COLUMN))


def as_counted(df: DataFrame) -> DataFrame:
    """Add a `copies` column set to 1, unless the column already exists."""
    return (
        df
        if COPIES_COLUMN in df.columns
        else df.withColumn(COPIES_COLUMN, lit(1).cast("long"))
    )


def expand_copies(
    df: DataFrame,
    max_in_place: int = MAX_COPIES_IN_PLACE,
    heavy: DataFrame | None = None,
) -> DataFrame:
    """Repeat each row `copies` times and drop the count column.

    Most rows are expanded without a shuffle. A row with n copies, where n exceeds `max_in_place`, is first
    split into about sqrt(n) chunks of sqrt(n) copies and repartitioned, so that no single task or array
    has to hold them all. Finding those rows scans `df` a second time, unless `heavy` provides a cheaper
    source for them.
    """
    copies = col(COPIES_COLUMN)
    chunk_size = ceil(sqrt(copies))
    chunks_df = (
        (df if heavy is None else heavy)
        .filter(copies > max_in_place)
        .withColumn("_start", _steps(copies, chunk_size))
        .withColumn(COPIES_COLUMN, least(chunk_size, copies - col("_start")))
        .drop("_start")
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    combined_df = df.filter(copies.between(1, max_in_place)).unionByName(chunks_df)
    return combined_df.withColumn("_copy", _steps(copies, lit(1))).drop(
        "_copy", COPIES_COLUMN
    )


def _steps(end: Column, step: Column) -> Column:
    return explode(sequence(lit(0), end - 1, step))
