"""Silver layer: the complete index rows of both levels, joined to enrolment.

This is a left join on names that keeps only the index columns. Enrolment therefore only determines how often
an index row appears: once per matching row, or once if unmatched. Enrolment is pre-aggregated to a count per
join key, which avoids running the many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when

from cartable.functions.rows import all_of, any_of
from cartable.functions.text import folder_name, null_as_empty
from cartable.operators.cleaning import drop_incomplete_rows
from cartable.operators.copies import (
    COPIES_COLUMN,
    MAX_COPIES_IN_PLACE,
    count_copies,
    expand_copies,
)
from cartable.operators.joins import is_broadcastable, lookup_join, prefilter_by_keys
from cartable.plans.standardise import ECOLE, RECORD_COLUMNS
from cartable.sources.lakehouse import Lakehouse
from cartable.sources.scratch import materialise

SILVER_TABLE = "final_silver"

# Silver is partitioned by level and school year, so an incremental load can overwrite only its own partitions.
SILVER_PARTITIONS = ("niveau", "rentree_folder")

# Maximum number of large partitions written without a shuffle. Each task keeps one file open per partition.
MAX_UNSHUFFLED_PARTITIONS = 24
CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_UNSHUFFLED_PARTITIONS + 1)
}

# Partitions below this fraction of the largest one's row count would produce small files without a shuffle.
MIN_UNSHUFFLED_SHARE = 0.05

# The join key and its source columns on each side. Names are compared only for écoles. A null place is treated
# as an empty string, while a null in any other key column never matches.
JOIN_KEY = ("niveau", "departement", "name_key", "place_key")
INDEX_KEY_SOURCES = {"name": "nom_etablissement", "place": "nom_commune"}
ENROLMENT_KEY_SOURCES = {"name": "denomination_principale", "place": "patronyme"}

CRITICAL_COLUMNS = ("rentree_scolaire", "uai", "effectifs", "ips_indice")


def index_with_join_key(index: DataFrame) -> DataFrame:
    """Add the join key to index rows: département, commune and, for écoles, school name."""
    return _with_join_key(index, **INDEX_KEY_SOURCES)


def enrolment_with_join_key(enrolment: DataFrame) -> DataFrame:
    """Add the join key to enrolment rows: département, patronyme and, for écoles, denomination."""
    return _with_join_key(enrolment, **ENROLMENT_KEY_SOURCES)


def match_counts(enrolment: DataFrame) -> DataFrame:
    """Count enrolment rows per join key."""
    return count_copies(enrolment_with_join_key(enrolment).select(*JOIN_KEY))


def filter_fanout_counts(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Filter the match counts to keys that cause fan-out in `index`. Other keys do not affect silver."""
    return prefilter_by_keys(
        counts.filter(col(COPIES_COLUMN) > 1), index_with_join_key(index), JOIN_KEY
    )


def prepare_counts_for_join(index: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Return the match counts, filtered and materialised if they are too large to broadcast.

    Few schools are named after their commune, so few keys cause fan-out. Materialising those gives Spark accurate
    size statistics: if they can be broadcast, the wide index rows are not shuffled.
    """
    counts = match_counts(enrolment)
    return (
        counts
        if is_broadcastable(counts)
        else materialise(filter_fanout_counts(index, counts))
    )


def build_silver_with_counts(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the complete index rows with `copies`, the number of silver rows each one represents."""
    joined = lookup_join(
        index_with_join_key(drop_incomplete_rows(index, RECORD_COLUMNS)),
        counts,
        JOIN_KEY,
        "left",
    )
    return joined.select(
        *index.columns, coalesce(COPIES_COLUMN, lit(1)).alias(COPIES_COLUMN)
    )


def silver_rows(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the complete index rows, expanded to one row per copy.

    Rows with very high fan-out are found by an inner join to the few skewed keys. Usually there are none, so Spark
    eliminates that join before scanning its input, and the index is read only once.
    """
    skewed_keys = counts.filter(col(COPIES_COLUMN) > MAX_COPIES_IN_PLACE)
    if not is_broadcastable(skewed_keys):
        skewed_keys = materialise(skewed_keys)
    skewed_rows = lookup_join(
        index_with_join_key(drop_incomplete_rows(index, RECORD_COLUMNS)),
        skewed_keys,
        JOIN_KEY,
    )
    return expand_copies(
        build_silver_with_counts(index, counts),
        heavy=skewed_rows.select(*index.columns, COPIES_COLUMN),
    )


def rebalance_by_level_and_year(rows: DataFrame) -> DataFrame:
    """Add the year partition column and rebalance by `SILVER_PARTITIONS` to produce well-sized files."""
    return _with_year_partition(rows).hint("rebalance", *SILVER_PARTITIONS)


def rebalance_small_partitions(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Rebalance like `rebalance_by_level_and_year`, but skip the shuffle for the largest partitions of `index`.

    Writing with `CONCURRENT_WRITER_SETTINGS` also avoids sorting their rows. Small partitions still produce few files.
    """
    key = ("niveau", "rentree_scolaire")
    top_counts = (
        count_copies(index.select(*key))
        .orderBy(desc(COPIES_COLUMN), *key)
        .take(MAX_UNSHUFFLED_PARTITIONS)
    )
    large_partitions = [
        row
        for row in top_counts
        if row[COPIES_COLUMN] >= MIN_UNSHUFFLED_SHARE * top_counts[0][COPIES_COLUMN]
    ]
    is_large = any_of(
        all_of(col(name).eqNullSafe(partition[name]) for name in key)
        for partition in large_partitions
    )
    return _with_year_partition(rows.filter(is_large)).unionByName(
        rebalance_by_level_and_year(rows.filter(~is_large))
    )


def read_silver(lakehouse: Lakehouse) -> DataFrame:
    """Read the silver table's eleven data columns, excluding its partition columns."""
    return lakehouse.read(SILVER_TABLE).drop(*SILVER_PARTITIONS)


def build_lenient_silver(index: DataFrame) -> DataFrame:
    """Drop only rows missing a critical value, and return each distinct row with its occurrence count."""
    return count_copies(drop_incomplete_rows(index, CRITICAL_COLUMNS))


def _with_year_partition(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rentree_folder", folder_name(col("rentree_scolaire")))


def _with_join_key(rows: DataFrame, name: str, place: str) -> DataFrame:
    name_key = when(col("niveau") == ECOLE, col(name)).otherwise("")
    return rows.withColumns(
        {"name_key": name_key, "place_key": null_as_empty(col(place))}
    )
