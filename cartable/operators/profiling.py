"""Table previews and profiling for data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    collect_list,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartable.functions.aggregates import sum_if
from cartable.operators.conform import column
from cartable.operators.copies import COPIES_COLUMN, count_copies
from cartable.operators.joins import is_broadcastable

# Hash width for duplicate detection, and the maximum number of 64-bit words in the bitmap of duplicate hashes.
# Neither value affects results: a collision only causes an unnecessary full-row comparison.
HASH_BITS = 40
BITMAP_WORDS = 1 << 19


def preview(rows: DataFrame, count: int = 5) -> DataFrame:
    """Return the first `count` rows as `row_no` and `row_text`.

    Rows are sorted by all columns, nulls last, so the result does not depend on the storage layout.
    """
    columns = [column(name) for name in rows.columns]
    head_df = rows.orderBy(*(col.asc_nulls_last() for col in columns)).limit(count)
    sort_key = struct(*(field for col in columns for field in (col.isNull(), col)))
    row_text = array_join(array(*(col.cast("string") for col in columns)), ";", "")
    sorted_df = head_df.agg(
        sort_array(collect_list(struct(sort_key, row_text.alias("text")))).alias("rows")
    )
    numbered_df = sorted_df.select(posexplode("rows.text").alias("place", "row_text"))
    return numbered_df.select((F.col("place") + 1).alias("row_no"), "row_text")


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count and total length in one scan."""
    values = array(*(column(name).cast("string") for name in rows.columns))
    value_counts_df = count_copies(
        rows.select(posexplode(values).alias("place", "value"))
    )
    # Add a zero-count placeholder per column, so that an empty table is reported too.
    placeholders_df = rows.sparkSession.range(
        0, len(rows.columns), numPartitions=1
    ).select(F.col("id").cast("int"), lit(None), lit(0))
    name = get(lit(rows.columns), "place").alias("column_name")
    return (
        value_counts_df.union(placeholders_df)
        .groupBy(name)
        .agg(
            F.sum(COPIES_COLUMN).alias("row_count"),
            sum_if(isnull("value"), COPIES_COLUMN).alias("null_count"),
            F.count("value").alias("distinct_count"),
            sum_if(isnotnull("value"), length("value") * F.col(COPIES_COLUMN)).alias(
                "total_chars"
            ),
        )
    )


def profile_rows(rows: DataFrame, measure_col: str | None = None) -> DataFrame:
    """Return one row with `row_count`, exact `distinct_rows` and the `total` of an optional integer column.

    A large table is scanned twice, so that only potential duplicates are shuffled as full rows.
    """
    measure = column(measure_col) if measure_col else lit(None)
    flagged_df = (
        rows.withColumn("_compare", lit(True))
        if is_broadcastable(rows)
        else _flag_duplicate_candidates(rows)
    )
    compare_cols = (when(F.col("_compare"), column(name)) for name in rows.columns)
    grouped_df = flagged_df.groupBy("_compare", *compare_cols).agg(
        F.count("*").alias(COPIES_COLUMN), F.sum(measure).alias("total")
    )
    return grouped_df.agg(
        coalesce(F.sum(COPIES_COLUMN), lit(0)).alias("row_count"),
        (count_if("_compare") + sum_if(~F.col("_compare"), COPIES_COLUMN)).alias(
            "distinct_rows"
        ),
        F.sum("total").cast("long").alias("total"),
    )


def _flag_duplicate_candidates(rows: DataFrame) -> DataFrame:
    """Flag potential duplicates in `_compare`. An unflagged row has a unique hash, so it cannot be a duplicate."""
    hashed_df = rows.withColumn(
        "_hash",
        shiftrightunsigned(xxhash64(*map(column, rows.columns)), 64 - HASH_BITS),
    )
    word_index = shiftright("_hash", 6) % BITMAP_WORDS
    bit_mask = expr("shiftleft(1L, int(_hash % 64))")
    duplicate_hashes_df = count_copies(hashed_df.select("_hash")).filter(
        F.col(COPIES_COLUMN) > 1
    )
    bitmap_df = duplicate_hashes_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    flagged_df = hashed_df.join(
        broadcast(bitmap_df), word_index == F.col("_word"), "left"
    ).withColumn("_compare", is_set)
    return flagged_df.drop("_hash", "_word", "_bits")
