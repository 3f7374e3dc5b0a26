"""Data quality checks on the raw sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, least, when

from cartable.functions.aggregates import sum_if
from cartable.functions.rows import all_not_null, explode_records
from cartable.operators.cleaning import get_incomplete_rows
from cartable.plans.standardise import (
    ECOLE,
    PARSERS,
    RECORD_COLUMNS,
    SOURCE_NAMES,
    TEXT_COLUMNS,
    standardise,
)
from cartable.sources.datasets import EFFECTIFS_COLLEGE, EFFECTIFS_ECOLE, Dataset


def audit_completeness(raw_index: DataFrame) -> DataFrame:
    """Count null, empty and unparseable values per level and column, and rows silver drops for that column alone.

    Rows are pre-aggregated by error pattern, which has low cardinality, so the scan feeds one narrow
    aggregation instead of four counters per column.
    """

    def classify_error(name: str) -> Column:
        raw = col(_raw_column_name(name))
        return (
            when(raw.isNull(), "null")
            .when(raw == "", "empty")
            .when(isnull(name), "unreadable")
        )

    null_count = sum(isnull(name).cast("int") for name in RECORD_COLUMNS)
    pattern_counts = (
        _standardise_keeping_raw(raw_index)
        .groupBy(
            "niveau",
            null_count.alias("nulls"),
            *(classify_error(name).alias(name) for name in RECORD_COLUMNS),
        )
        .count()
    )
    unpivoted = pattern_counts.select(
        "*",
        explode_records(
            {"column_name": name, "fault": col(name)} for name in RECORD_COLUMNS
        ),
    )
    # An empty string is valid in a text column but parses to null in a numeric one.
    is_null_after_parsing = (col("fault") == "null") | (
        isnotnull("fault") & col("column_name").isin(*PARSERS)
    )
    return unpivoted.groupBy("niveau", "column_name").agg(
        F.sum("count").alias("row_count"),
        *(
            sum_if(col("fault") == kind, "count").alias(f"{kind}_count")
            for kind in ("null", "empty", "unreadable")
        ),
        sum_if(is_null_after_parsing & (col("nulls") == 1), "count").alias(
            "sole_cause_count"
        ),
    )


def get_rejected_rows(raw_index: DataFrame) -> DataFrame:
    """Return the index rows that silver drops, with their raw values and the columns that caused the rejection."""
    rejected = get_incomplete_rows(_standardise_keeping_raw(raw_index), RECORD_COLUMNS)
    return rejected.select(
        "niveau", *map(_raw_column_name, RECORD_COLUMNS), "null_columns"
    )


def audit_enrolment_rules(enrolment: DataFrame) -> DataFrame:
    """Count the enrolment rows that violate each validation rule, per level and year. A row may violate several."""
    ecole_rules = _build_count_rules(EFFECTIFS_ECOLE)
    college_rules = _build_count_rules(EFFECTIFS_COLLEGE)
    rules = {
        name: when(col("niveau") == ECOLE, ecole_rules[name]).otherwise(
            college_rules[name]
        )
        for name in ecole_rules
    }
    rules["no_class"] = (col("nombre_eleves") > 0) & (col("nombre_classes") == 0)
    counts_per_key = enrolment.groupBy("uai", "niveau", "annee").agg(
        count("*").alias("rows"),
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items()),
    )
    missing_key = isnull("annee") | isnull("uai") | (col("uai") == "")
    return counts_per_key.groupBy("niveau", "annee").agg(
        F.sum("rows").alias("row_count"),
        sum_if(missing_key, "rows").alias("missing_key"),
        sum_if(~missing_key & (col("rows") > 1), "rows").alias("repeated_key"),
        *(F.sum(name).alias(name) for name in rules),
    )


def audit_geography(index: DataFrame, departements: DataFrame) -> DataFrame:
    """Validate each observed (`code_departement`, `departement`, `academie`) against the official reference table."""
    observed = index.groupBy("code_departement", "departement", "academie").agg(
        count("*").alias("row_count")
    )
    reference = departements.select(
        "code_departement",
        *(col(name).alias(f"expected_{name}") for name in ("departement", "academie")),
    )
    status = (
        when(isnull("expected_departement"), "unknown_code")
        .when(
            ~col("departement").eqNullSafe(col("expected_departement")),
            "wrong_departement",
        )
        .when(~col("academie").eqNullSafe(col("expected_academie")), "wrong_academie")
        .otherwise("ok")
    )
    return observed.join(reference, "code_departement", "left").withColumn(
        "status", status
    )


def _raw_column_name(name: str) -> str:
    return name if name in TEXT_COLUMNS else f"{SOURCE_NAMES[name]}_raw"


def _standardise_keeping_raw(raw_index: DataFrame) -> DataFrame:
    return standardise(
        raw_index.withColumns({_raw_column_name(name): col(name) for name in PARSERS})
    )


def _build_count_rules(dataset: Dataset) -> dict[str, Column]:
    count_columns = [
        name for name in dataset.columns if name.startswith("nombre_")
    ] + dataset.grades
    return {
        "missing_count": ~all_not_null(count_columns),
        "negative_count": least(*count_columns) < 0,
        "total_mismatch": sum(col(name).cast("long") for name in dataset.grades)
        != col("nombre_eleves"),
    }
