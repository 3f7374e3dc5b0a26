"""Audits of how index and enrolment rows match: by silver join key, by identifier, or by fuzzy name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)

from cartable.functions.aggregates import weighted_mean, weighted_sum
from cartable.functions.rows import all_of, all_not_null
from cartable.functions.text import null_as_empty
from cartable.operators.conform import column, prefix_columns
from cartable.operators.copies import COPIES_COLUMN
from cartable.operators.grid import salted_join
from cartable.operators.joins import count_rows_per_key
from cartable.operators.similarity import find_nearest_names
from cartable.operators.sketches import find_frequent_keys
from cartable.plans.records import OUTPUT_KEY_COLUMNS, SCHOOL_YEAR_KEY
from cartable.plans.silver import (
    ENROLMENT_KEY_SOURCES,
    INDEX_KEY_SOURCES,
    JOIN_KEY,
    enrolment_with_join_key,
    index_with_join_key,
)
from cartable.plans.standardise import ECOLE

# Minimum share of its table's rows for an enrolment join key to count as a hot key.
HOT_KEY_SHARE = 0.002


def outer_join_sources(level: str, index: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Full outer join one level's stored raw index and enrolment tables on the silver join key.

    All columns from both sides are kept, prefixed with their table name.
    """
    left_prefix = f"ips_{level}"
    right_prefix = f"effectifs_{level}"
    index = prefix_columns(index, left_prefix)
    enrolment = prefix_columns(enrolment, right_prefix)

    def with_join_key(df: DataFrame, prefix: str, name: str, place: str) -> DataFrame:
        return df.withColumns(
            {
                "departement": col(f"{prefix}_departement"),
                "name_key": col(f"{prefix}_{name}") if level == ECOLE else lit(""),
                "place_key": null_as_empty(col(f"{prefix}_{place}")),
                # A row ID lets the salted join spread duplicate rows. Stored rows are always read in the same order.
                f"{prefix}_position": monotonically_increasing_id(),
            }
        )

    joined = salted_join(
        with_join_key(index, left_prefix, **INDEX_KEY_SOURCES),
        with_join_key(enrolment, right_prefix, **ENROLMENT_KEY_SOURCES),
        ["place_key", "departement", "name_key"],
        "full_outer",
    )
    status = _match_status(col("in_left"), col("in_right"))
    return joined.select(status, *map(column, index.columns + enrolment.columns))


def audit_join_keys(index: DataFrame, enrolment: DataFrame) -> DataFrame:
    """For each silver join key, count the rows on each side and the rows a full outer join would produce."""
    counts = count_rows_per_key(
        index_with_join_key(index), enrolment_with_join_key(enrolment), JOIN_KEY
    )
    left_count = col("left_rows")
    right_count = col("right_rows")
    is_matched = (left_count > 0) & (right_count > 0) & all_not_null(JOIN_KEY)
    return counts.select(
        *JOIN_KEY,
        left_count.alias("ips_rows"),
        right_count.alias("effectifs_rows"),
        is_matched.alias("is_matched"),
        when(is_matched, left_count * right_count)
        .otherwise(left_count + right_count)
        .alias("joined_rows"),
    )


def find_hot_keys(enrolment: DataFrame, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Find skewed enrolment join keys that would cause a large fan-out for any matching index row."""
    return find_frequent_keys(
        enrolment_with_join_key(enrolment),
        by=JOIN_KEY[:1],
        key=JOIN_KEY[1:],
        share=min_share,
    )


def measure_join_fanout(silver_with_counts: DataFrame) -> DataFrame:
    """Compare row counts, pupil totals and mean index before and after join fan-out, per `academie` and level."""
    return silver_with_counts.groupBy("academie", "niveau").agg(
        count("*").alias("source_rows"),
        F.sum("effectifs").alias("source_pupils"),
        avg("ips_indice").alias("source_ips"),
        F.sum(COPIES_COLUMN).alias("silver_rows"),
        weighted_sum("effectifs", COPIES_COLUMN).alias("silver_pupils"),
        weighted_mean("ips_indice", COPIES_COLUMN).alias("silver_ips"),
        count_if(col(COPIES_COLUMN) > 1).alias("multiplied_rows"),
        F.max(COPIES_COLUMN).alias("max_multiplicity"),
    )


def match_by_identifier(
    index_records: DataFrame, enrolment_records: DataFrame
) -> DataFrame:
    """Full outer join index and enrolment records, returning one row per school and year."""
    location_columns = ("academie", "departement")
    enrolment_records = enrolment_records.withColumnsRenamed(
        {name: f"enrolled_{name}" for name in location_columns}
    )
    return index_records.join(
        enrolment_records, list(SCHOOL_YEAR_KEY), "full_outer"
    ).select(
        *OUTPUT_KEY_COLUMNS,
        _match_status(isnotnull("effectifs"), isnotnull("nombre_eleves")),
        *(coalesce(name, f"enrolled_{name}").alias(name) for name in location_columns),
        "effectifs",
        "ips_indice",
        "categorie_ips",
        "nombre_eleves",
        "nombre_classes",
        "education_prioritaire",
        (col("effectifs").cast("long") - col("nombre_eleves")).alias("pupil_gap"),
    )


def match_by_name(index: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Match each index school name to the closest full enrolment name in its commune, within edit distance 2."""
    commune_key = ("departement", "nom_commune")
    names = index.select(*commune_key, col("nom_etablissement").alias("name"))
    full_name = concat_ws(" ", "denomination_principale", nullif("patronyme", lit("")))
    candidates = enrolment.filter(isnotnull("denomination_principale")).select(
        "departement", col("commune").alias("nom_commune"), full_name.alias("name")
    )
    has_commune = all_of(col(name) != "" for name in commune_key)
    matches = find_nearest_names(
        names.filter(has_commune & (col("name") != "")),
        candidates.filter(has_commune),
        commune_key,
    )
    return matches.toDF(
        *commune_key, "nom_etablissement", "matched_name", "name_distance"
    )


def _match_status(in_index: Column, in_enrolment: Column) -> Column:
    status = (
        when(in_index & in_enrolment, "both")
        .when(in_index, "ips_only")
        .otherwise("effectifs_only")
    )
    return status.alias("match_status")
