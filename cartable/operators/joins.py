"""Lookup joins that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, xxhash64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join key may be skewed, to `lookup_df`, which has few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise both sides are shuffled, and adaptive
    query execution splits the skewed partitions. That requires the join to have its own shuffles, which it
    lacks next to an aggregation on the same key. Adding a hash of the key to the join condition guarantees
    those shuffles, and lets the sort compare a number before any strings.
    """
    df, lookup_df = _with_key_hashes(df, lookup_df, key)
    return df.join(lookup_df, ["_key_hash", *key], how).drop("_key_hash")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate in bytes. For a stored table, this is the size of its files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's auto-broadcast threshold.

    The estimate ignores filters and aggregations, so a small result of a large input qualifies only once materialised.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def prefilter_by_keys(
    lookup_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter `lookup_df` to the keys in `keys_df`, from which only distinct key hashes are shuffled.

    Hash collisions can cause false positives, but never drop a matching row. Either side may be skewed.
    """
    keys_df, lookup_df = (
        df.withColumnRenamed("_key_hash", "_wanted")
        for df in _with_key_hashes(keys_df, lookup_df, key)
    )
    return lookup_join(
        lookup_df, keys_df.select("_wanted").distinct(), ["_wanted"], "left_semi"
    ).drop("_wanted")


def count_rows_per_key(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `left_rows` and `right_rows` counts for every key on either side. Nulls are grouped together."""
    combined_df = left.select(*key, lit(True).alias("_left")).union(
        right.select(*key, lit(False))
    )
    return combined_df.groupBy(*key).agg(
        count_if("_left").alias("left_rows"),
        count_if(~col("_left")).alias("right_rows"),
    )


def _with_key_hashes(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[name] != right_types[name] for name in key):
        raise TypeError(
            f"the key columns {list(key)} must have the same types on both sides"
        )
    key_hash = xxhash64(*key)
    return left.withColumn("_key_hash", key_hash), right.withColumn(
        "_key_hash", key_hash
    )
