"""Repairs for source data errors whose correct values can be inferred from the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    struct,
    when,
)

from cartable.functions.aggregates import varies
from cartable.functions.rows import explode_records
from cartable.functions.text import concat_matching_names
from cartable.operators.cleaning import get_incomplete_rows, drop_incomplete_rows
from cartable.operators.joins import lookup_join
from cartable.plans.records import (
    GRADES,
    OUTPUT_KEY_COLUMNS,
    SCHOOL_KEY,
    is_grade_reported,
)
from cartable.plans.silver import CRITICAL_COLUMNS
from cartable.plans.standardise import RECORD_COLUMNS

DESCRIPTIVE_COLUMNS = tuple(
    name for name in RECORD_COLUMNS if name not in CRITICAL_COLUMNS
)


def fill_incomplete_rows(index: DataFrame) -> DataFrame:
    """Impute nulls in index rows from the same school's other rows, and return the rows that become complete.

    `filled_columns` lists the imputed columns. Empty strings are ignored as fill values, and a column stays null
    if the school has conflicting values for it.
    """

    def unique_value(name: str) -> Column:
        value = nullif(name, lit(""))
        return when(~varies(value), F.min(value)).alias(name)

    rows_with_uai = index.filter(col("uai") != "")
    incomplete_rows = get_incomplete_rows(
        drop_incomplete_rows(rows_with_uai, CRITICAL_COLUMNS), DESCRIPTIVE_COLUMNS
    )
    fill_values = rows_with_uai.groupBy(*SCHOOL_KEY).agg(
        struct(*map(unique_value, DESCRIPTIVE_COLUMNS)).alias("agreed")
    )
    filled = lookup_join(incomplete_rows, fill_values, SCHOOL_KEY).withColumns(
        {name: coalesce(name, f"agreed.{name}") for name in DESCRIPTIVE_COLUMNS}
    )
    return drop_incomplete_rows(
        filled.select(*index.columns, col("null_columns").alias("filled_columns"))
    )


def derive_count_corrections(enrolment_records: DataFrame) -> DataFrame:
    """Return the rule, column, reported and proposed value for each invalid count derivable from the other counts."""
    total = col("nombre_eleves")
    grade_columns = [f"eleves_{grade}" for grade in GRADES]
    is_invalid = {
        name: is_grade_reported(name) & (isnull(name) | (col(name) < 0))
        for name in grade_columns
    }
    records = enrolment_records.withColumns(
        {
            "gaps": sum(condition.cast("int") for condition in is_invalid.values()),
            "in_grades": sum(
                greatest(name, lit(0)).cast("long") for name in grade_columns
            ),
        }
    )
    tenfold_total = {
        "applies": (col("gaps") == 0) & (total == 10 * col("in_grades")),
        "rule": "tenfold_total",
        "column_name": "nombre_eleves",
        "reported": total,
        "proposed": col("in_grades"),
    }
    missing_grade = {
        "applies": (col("gaps") == 1) & (total >= col("in_grades")),
        "rule": "missing_grade",
        "column_name": concat_matching_names(is_invalid),
        "reported": when(least(*grade_columns) < 0, least(*grade_columns)),
        "proposed": total - col("in_grades"),
    }
    return (
        records.select(
            *OUTPUT_KEY_COLUMNS, explode_records([tenfold_total, missing_grade])
        )
        .filter("applies")
        .drop("applies")
    )
