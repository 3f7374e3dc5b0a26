"""Exact nearest-name search within edit distance 2, using blocking to avoid all-pairs comparison in a group.

Two edits cannot affect all three segments of a name, so similar names share a segment at nearly the same position
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). These segments serve as blocking keys, and names are compared
only within a block. School names share long substrings, which makes some blocks oversized. Those are split
recursively, by removing the shared segment and blocking on the remainder, until every block is small on one side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    floor,
    isnotnull,
    isnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    struct,
    substr,
    upper,
    when,
    xxhash64,
)

from cartable.functions.rows import explode_records
from cartable.operators.conform import union_by_name
from cartable.operators.joins import lookup_join
from cartable.sources.scratch import materialise

MAX_EDITS = 2
PARTS = MAX_EDITS + 1

# A block is split again when both its query side and its candidate side have more names than this.
BLOCK_SIZE = 32

# Positions where a query name may contain an unedited segment of a candidate that is `longer` characters longer:
# the first segment at the start, the last at the end, and the middle one with one edit on either side of it.
ALIGNMENTS = [
    {"longer": length_diff, "part": segment, "shift": shift}
    for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
    for segment, shift in [
        (0, 0),
        *((1, shift) for shift in (-1, 0, 1) if abs(length_diff + shift) <= 1),
        (2, -length_diff),
    ]
]


def find_nearest_names(
    names_df: DataFrame,
    candidates_df: DataFrame,
    group_cols: Sequence[str],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Match each distinct `name` to the nearest candidate `name` in the same group, ignoring case.

    Returns the group columns, `name`, `nearest` and `distance`; the last two are null when no candidate is within
    two edits. Ties are broken by choosing the lexicographically smallest candidate.
    """
    lookup_df = candidates_df.groupBy(*group_cols, upper("name").alias("upper")).agg(
        F.min("name").alias("nearest")
    )
    names_df = (
        names_df.select(*group_cols, "name")
        .distinct()
        .withColumn("upper", upper("name"))
    )
    lookup_df = materialise(lookup_df)
    joined_df = materialise(names_df.join(lookup_df, [*group_cols, "upper"], "left"))

    unmatched_df = joined_df.filter(isnull("nearest"))
    entries_df = unmatched_df.select(
        *group_cols, "name", "upper", lit(True).alias("sought")
    ).union(lookup_df.select(*group_cols, "nearest", "upper", lit(False)))
    entries_df = entries_df.withColumnRenamed("upper", "rest").withColumn(
        "block", xxhash64(*group_cols)
    )
    fuzzy_df = _compute_edit_distances(
        union_by_name(_iter_small_blocks(entries_df, block_size)), group_cols
    )

    exact_df = joined_df.select(
        *group_cols, "name", "nearest", when(isnotnull("nearest"), 0).alias("distance")
    )
    best_match = F.min(when(isnotnull("nearest"), struct("distance", "nearest")))
    best_matches_df = (
        exact_df.unionByName(fuzzy_df)
        .groupBy("name", *group_cols)
        .agg(best_match.alias("best"))
    )
    return best_matches_df.select(*group_cols, "name", "best.nearest", "best.distance")


def _iter_small_blocks(entries_df: DataFrame, block_size: int) -> Iterator[DataFrame]:
    """Split blocks until none is oversized, yielding at each depth the entries that need no further splitting."""
    while True:
        entries_df = _split_blocks(entries_df)
        # With fewer remaining characters than segments, splitting no longer separates candidates.
        is_splittable = ~col("sought") & (length("rest") >= PARTS)
        sizes_df = entries_df.groupBy("block").agg(
            least(count_if("sought"), count_if(is_splittable)).alias("size")
        )
        oversized_df = materialise(
            sizes_df.filter(col("size") > block_size).select("block")
        )
        if oversized_df.isEmpty():
            yield entries_df
            return
        yield lookup_join(entries_df, oversized_df, ["block"], "left_anti")
        entries_df = materialise(
            lookup_join(entries_df, oversized_df, ["block"], "left_semi").distinct()
        )


def _split_blocks(entries_df: DataFrame) -> DataFrame:
    """Assign each entry to a sub-block for every segment it may share, and remove that segment from `rest`."""
    aligned_df = entries_df.select("*", length("rest").alias("length")).select(
        "*", explode_records(ALIGNMENTS)
    )
    candidate_len = col("length") + col("longer")
    segment = col("part")
    start, end = (
        floor(candidate_len * bound / PARTS).cast("int") + col("shift")
        for bound in (segment, segment + 1)
    )
    is_identity_alignment = (col("longer") == 0) & (col("shift") == 0)
    in_bounds = (candidate_len >= 0) & (start >= 0) & (end <= col("length"))
    updates = {
        "block": xxhash64(
            "block", candidate_len, segment, substr("rest", start + 1, end - start)
        ),
        "rest": concat(left("rest", start), substr("rest", end + 1)),
    }
    return (
        aligned_df.filter((col("sought") | is_identity_alignment) & in_bounds)
        .withColumns(updates)
        .select(*entries_df.columns)
    )


def _compute_edit_distances(
    entries_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    queries_df = entries_df.filter("sought").select("block", *group_cols, "name")
    candidates_df = entries_df.filter(~col("sought")).select(
        "block", *group_cols, col("name").alias("nearest")
    )
    distance = levenshtein(upper("name"), upper("nearest"), MAX_EDITS)
    pairs_df = queries_df.join(candidates_df, ["block", *group_cols]).select(
        *group_cols, "name", "nearest", distance.alias("distance")
    )
    return pairs_df.filter(col("distance") >= 0)
