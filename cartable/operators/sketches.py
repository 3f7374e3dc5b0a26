"""Approximate aggregations in bounded memory. Each task builds a fixed-size sketch; only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
REGISTER_BITS = 15


def estimate_distinct_counts(
    df: DataFrame, by: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct counts per `by` group, adding a grand total row flagged with `is_total`.

    `column_mapping` maps output names to the columns to count. The total merges the per-group sketches.
    """
    # The sketch ignores empty strings, so hash the values first to have them counted.
    hashes = {
        name: when(isnotnull(source), xxhash64(source))
        for name, source in column_mapping.items()
    }
    sketches_df = df.groupBy(by).agg(
        *(
            hll_sketch_agg(value, REGISTER_BITS).alias(name)
            for name, value in hashes.items()
        )
    )
    total_df = sketches_df.agg(
        *(hll_union_agg(name).alias(name) for name in column_mapping)
    )
    combined_df = sketches_df.withColumn("is_total", lit(False)).unionByName(
        total_df.withColumn("is_total", lit(True)), allowMissingColumns=True
    )
    return combined_df.withColumns(
        {name: hll_sketch_estimate(name) for name in column_mapping}
    )


def find_frequent_keys(
    df: DataFrame, by: Sequence[str], key: Sequence[str], share: float
) -> DataFrame:
    """Find each group's heavy hitters in one pass, with estimated counts in `approx_rows`.

    Every key with at least `share` of its group's rows is returned, and none with less than `share / 2`.
    The count error is at most `share / 4` of the group's rows.
    """
    # The frequent-items sketch has an error of at most 3.5 / `max_items_tracked` of the row count.
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    serialised_df = df.select(*by, to_json(struct(*key)).alias("packed"))
    sketches_df = serialised_df.groupBy(*by).agg(
        count("*").alias("group_rows"),
        expr(f"approx_top_k(packed, {top_k}, {max_items_tracked})").alias("top"),
    )
    frequent_df = sketches_df.select("*", inline("top")).filter(
        col("count") >= col("group_rows") * share * 0.75
    )
    parsed_df = frequent_df.withColumn("key", from_json("item", df.select(*key).schema))
    return parsed_df.select(*by, "key.*", col("count").alias("approx_rows"))
