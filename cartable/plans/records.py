"""Records deduplicated by school and year, for analyses that must not double count schools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from cartable.functions.labels import social_band
from cartable.functions.numbers import leading_year, parse_decimal
from cartable.functions.rows import all_not_null
from cartable.operators.cleaning import deduplicate_by_key
from cartable.operators.conform import project_as
from cartable.plans.standardise import (
    COLLEGE_SOURCE_NAMES,
    ECOLE,
    RECORD_COLUMNS,
    standardise,
)
from cartable.sources.datasets import EFFECTIFS_COLLEGE, EFFECTIFS_ECOLE

# The identifier comes first because sorts compare the leading key fastest.
SCHOOL_KEY = ("uai", "niveau")
SCHOOL_YEAR_KEY = (*SCHOOL_KEY, "annee")
OUTPUT_KEY_COLUMNS = ("niveau", "uai", "annee")

# Grades, youngest first, then the special-needs units.
GRADES = (
    "maternelle",
    "cp",
    "ce1",
    "ce2",
    "cm1",
    "cm2",
    "6e",
    "5e",
    "4e",
    "3e",
    "ulis",
)

# Deduplication keeps the top row per school and year, ordered by these columns descending.
INDEX_DEDUP_ORDER = (
    "effectifs",
    "ips_indice",
    "academie",
    "code_departement",
    "departement",
    "nom_etablissement",
    "code_insee",
    "nom_commune",
    "secteur",
)
ENROLMENT_DEDUP_ORDER = (
    "nombre_eleves",
    "nombre_classes",
    *(f"eleves_{grade}" for grade in GRADES),
    "education_prioritaire",
    "secteur",
    "academie",
    "departement",
    "commune",
)

HISTORY_COLUMNS = ("nom_etablissement", "secteur", "code_insee")


def with_year(index: DataFrame) -> DataFrame:
    """Parse the school year into `annee` and drop rows missing a school identifier or year."""
    index_with_year = index.withColumn("annee", leading_year(col("rentree_scolaire")))
    return index_with_year.filter(_has_school_year_key())


def is_usable_record() -> Column:
    """Return a predicate for complete index rows with a positive pupil count."""
    return all_not_null(RECORD_COLUMNS) & (col("effectifs") > 0)


def school_years(index: DataFrame, up_to: str = INDEX_DEDUP_ORDER[-1]) -> DataFrame:
    """Deduplicate index records by school and year, and add the social band.

    Ordering columns after `up_to` are pruned before the shuffle. They only break ties, so omitting them
    does not change the values of the earlier columns.
    """
    order_columns = dedup_order_through(INDEX_DEDUP_ORDER, up_to)
    deduplicated = deduplicate_by_key(
        with_year(index).filter(is_usable_record()), SCHOOL_YEAR_KEY, order_columns
    )
    return deduplicated.select(
        *OUTPUT_KEY_COLUMNS, *order_columns, social_band().alias("categorie_ips")
    )


def college_years_with_spread(raw_colleges: DataFrame) -> DataFrame:
    """Return the collège records of `school_years` that report `ips_spread`, the within-school standard deviation."""
    typed = standardise(
        project_as(
            raw_colleges, COLLEGE_SOURCE_NAMES | {"ips_spread": "ecart_type_ips"}
        )
    )
    usable = (
        with_year(typed)
        .filter(is_usable_record())
        .withColumn("ips_spread", parse_decimal(col("ips_spread")))
    )
    return deduplicate_by_key(
        usable, ["uai", "annee"], [*INDEX_DEDUP_ORDER, "ips_spread"]
    ).filter(col("ips_spread") >= 0)


def enrolment_years(
    enrolment: DataFrame, up_to: str = ENROLMENT_DEDUP_ORDER[-1]
) -> DataFrame:
    """Deduplicate enrolment rows with a positive pupil count by school and year. Columns after `up_to` are not read."""
    order_columns = dedup_order_through(ENROLMENT_DEDUP_ORDER, up_to)
    usable = enrolment.filter(_has_school_year_key() & (col("nombre_eleves") > 0))
    return deduplicate_by_key(usable, SCHOOL_YEAR_KEY, order_columns).select(
        *OUTPUT_KEY_COLUMNS, *order_columns
    )


def is_grade_reported(column: str) -> Column:
    """Return a predicate for whether the source for a record's level has the given `eleves_` column."""
    return when(col("niveau") == ECOLE, column in EFFECTIFS_ECOLE.grades).otherwise(
        column in EFFECTIFS_COLLEGE.grades
    )


def join_records(
    schools: DataFrame, enrolment: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join two record tables one-to-one on school and year. Overlapping columns are taken from the left side."""
    non_key_columns = [name for name in schools.columns if name not in SCHOOL_YEAR_KEY]
    return schools.join(enrolment.drop(*non_key_columns), list(SCHOOL_YEAR_KEY), how)


def with_class_size(records: DataFrame) -> DataFrame:
    """Keep records with a positive class count (only écoles report one) and add pupils per class as `class_size`."""
    with_classes = records.filter(
        (col("niveau") == ECOLE) & (col("nombre_classes") > 0)
    )
    return with_classes.withColumn(
        "class_size", col("nombre_eleves") / col("nombre_classes")
    )


def build_school_history(schools: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each school's name, sector and commune. `valid_to` is exclusive."""
    window = Window.partitionBy(*SCHOOL_KEY).orderBy("annee")
    attributes = struct(*HISTORY_COLUMNS)
    flagged = schools.select(
        "*",
        row_number().over(window).alias("row_no"),
        count("*")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("rows"),
        attributes.eqNullSafe(lag(attributes).over(window)).alias("unchanged"),
    )
    next_version_row_no = coalesce(lead("row_no").over(window), col("rows") + 1)
    return flagged.filter(~col("unchanged")).select(
        "niveau",
        "uai",
        row_number().over(window).alias("version_no"),
        *HISTORY_COLUMNS,
        col("annee").alias("valid_from"),
        lead("annee").over(window).alias("valid_to"),
        (next_version_row_no - col("row_no")).alias("years_seen"),
    )


def dedup_order_through(
    order_columns: Sequence[str], last_column: str
) -> Sequence[str]:
    """Return the ordering columns up to and including `last_column`."""
    return order_columns[: order_columns.index(last_column) + 1]


def _has_school_year_key() -> Column:
    return (col("uai") != "") & isnotnull("annee")
