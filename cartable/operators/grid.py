"""A salted many-to-many join that stays parallel when one hot key produces most of the output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cartable.functions.rows import all_not_null
from cartable.operators.joins import lookup_join, count_rows_per_key
from cartable.session import get_shuffle_partitions
from cartable.sources.scratch import materialise

# Target rows per salt bucket. A key is hot when its output row count exceeds the square of this value.
ROWS_PER_SALT_BUCKET = 250


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run an inner or outer many-to-many join, adding `in_left` and `in_right` flags. Null keys never match.

    Adaptive query execution (AQE) cannot split a full outer join or detect that small inputs may produce a
    huge output, so the keys are counted eagerly. Hot keys are salted on both sides, and each pair of salt
    buckets is joined separately; any two matching rows share exactly one bucket pair.
    """
    salt_counts_df = materialise(_compute_salt_counts(left, right, key, rows_per_slice))
    salted_key = [*key, "_left_slice", "_right_slice"]

    def salt_and_repartition(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # An explicit partition count stops AQE from coalescing partitions with small input but large output.
        return _salt_and_replicate(
            df, salt_counts_df, key, side, other_side
        ).repartition(get_shuffle_partitions(df.sparkSession), *salted_key)

    joined_df = salt_and_repartition(left, "left", "right").join(
        salt_and_repartition(right, "right", "left"), salted_key, how
    )
    joined_df = joined_df.fillna(
        False, ["in_left", "in_right", "_left_repeated", "_right_repeated"]
    )
    # A row is replicated only if its key exists on the other side, so unmatched replicas are salting artefacts.
    is_unmatched_replica = (col("_left_repeated") & ~col("in_right")) | (
        col("_right_repeated") & ~col("in_left")
    )
    return joined_df.filter(~is_unmatched_replica).drop(
        "_left_slice", "_right_slice", "_left_repeated", "_right_repeated"
    )


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, key: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return each hot key with the number of salt buckets for each side."""
    num_partitions = get_shuffle_partitions(left.sparkSession)
    row_counts = {
        side: greatest(col(f"{side}_rows").cast("double"), lit(1.0))
        for side in ("left", "right")
    }
    bucket_counts = (
        least(ceil(row_count / rows_per_slice), lit(4 * num_partitions)).alias(
            f"_{side}_slices"
        )
        for side, row_count in row_counts.items()
    )
    output_rows = row_counts["left"] * row_counts["right"]
    hot_keys_df = count_rows_per_key(left, right, key).filter(
        all_not_null(key) & (output_rows > rows_per_slice**2)
    )
    return hot_keys_df.select(*key, *bucket_counts)


def _salt_and_replicate(
    df: DataFrame,
    salt_counts_df: DataFrame,
    key: Sequence[str],
    side: str,
    other_side: str,
) -> DataFrame:
    """Assign each row a salt bucket on its own side and replicate it for every bucket on the other side."""
    # Hashing the input partition ID spreads duplicate rows without depending on row order,
    # so a retried task assigns the same salts.
    row_hash = xxhash64(spark_partition_id(), *(df[name] for name in df.columns))
    num_buckets, num_other_buckets = (
        coalesce(f"_{name}_slices", lit(1)) for name in (side, other_side)
    )
    salt = when(all_not_null(key), pmod("_spread", num_buckets)).otherwise(
        col("_spread")
    )
    return (
        lookup_join(df.withColumn("_spread", row_hash), salt_counts_df, key, "left")
        .select(
            "*",
            lit(True).alias(f"in_{side}"),
            (num_other_buckets > 1).alias(f"_{side}_repeated"),
            salt.alias(f"_{side}_slice"),
        )
        .withColumn(
            f"_{other_side}_slice", explode(sequence(lit(0), num_other_buckets - 1))
        )
        .drop("_spread", "_left_slices", "_right_slices")
    )
