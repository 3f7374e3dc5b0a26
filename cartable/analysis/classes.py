"""Class, grade and priority education metrics by social band."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from cartable.functions.aggregates import sum_if
from cartable.functions.labels import NO_PRIORITY_STATUS, SOCIAL_BANDS, has_priority
from cartable.functions.rows import all_not_null, explode_records, next_year_value
from cartable.plans.records import GRADES, SCHOOL_KEY, join_records, with_class_size

# Pairs of consecutive grades that pupils move through without changing school.
GRADE_TRANSITIONS = (
    *pairwise(("cp", "ce1", "ce2", "cm1", "cm2")),
    *pairwise(("6e", "5e", "4e", "3e")),
)

# Target maximum class size, and the grades where it is halved under priority education.
MAX_CLASS_SIZE = 24
SPLIT_CLASS_GRADES = ("eleves_cp", "eleves_ce1")


def compute_class_sizes(schools: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Compute école class sizes per year, académie and social band."""
    return (
        with_class_size(join_records(schools, enrolment))
        .groupBy("annee", "academie", "categorie_ips")
        .agg(
            count("*").alias("schools"),
            F.sum("nombre_eleves").alias("total_eleves"),
            F.sum("nombre_classes").alias("total_classes"),
            (F.sum("nombre_eleves") / F.sum("nombre_classes")).alias("class_size"),
            F.max("class_size").alias("max_class_size"),
            count_if(col("nombre_classes") == 1).alias("single_class_schools"),
        )
    )


def compute_class_allocation(
    schools: DataFrame, enrolment: DataFrame, max_size: int = MAX_CLASS_SIZE
) -> DataFrame:
    """Count actual, required, missing and surplus école classes per year, académie and social band.

    Grades may share a class, so the required count is a school's total seats divided by `max_size`, rounded up.
    Under priority education, each pupil in a split-class grade counts as two seats.
    """
    split_class_pupils = sum(
        greatest(name, lit(0)).cast("long") for name in SPLIT_CLASS_GRADES
    )
    required_seats = col("nombre_eleves") + when(
        has_priority(), split_class_pupils
    ).otherwise(0)
    required_classes = ceil(required_seats / max_size)
    shortfall = required_classes - col("nombre_classes")
    return (
        with_class_size(join_records(schools, enrolment))
        .groupBy("annee", "academie", "categorie_ips")
        .agg(
            count("*").alias("schools"),
            count_if(shortfall > 0).alias("schools_short"),
            F.sum("nombre_classes").alias("total_classes"),
            F.sum(required_classes).alias("classes_needed"),
            sum_if(shortfall > 0, shortfall).alias("classes_missing"),
            sum_if(shortfall < 0, -shortfall).alias("classes_spare"),
        )
    )


def compute_grade_distribution(schools: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Compute each grade's pupil count and share per year, level and social band, ignoring negative counts."""
    group_keys = ("annee", "niveau", "categorie_ips")

    def build_grade_metrics(grade: str) -> dict[str, object]:
        pupils = col(f"eleves_{grade}")
        return {
            "grade": grade,
            "pupils": F.sum(when(pupils >= 0, pupils)),
            "schools": count_if(pupils > 0),
        }

    grades = (
        join_records(schools, enrolment)
        .groupBy(*group_keys)
        .agg(explode_records(map(build_grade_metrics, GRADES)))
    )
    share = try_divide("pupils", F.sum("pupils").over(Window.partitionBy(*group_keys)))
    return grades.filter(isnotnull("pupils")).withColumn("pupil_share", share)


def compute_class_changes(schools: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Count classes opened and closed per year, grouped by each school's previous-year académie and social band."""
    count_columns = ("nombre_classes", "nombre_eleves")
    year_pairs = _with_next_year(schools, with_class_size(enrolment), count_columns)
    class_change, pupil_change = (
        col(f"next.{name}").cast("long") - col(name) for name in count_columns
    )
    return year_pairs.groupBy(
        (col("annee") + 1).alias("annee"), "academie", "categorie_ips"
    ).agg(
        count("*").alias("schools"),
        sum_if(class_change > 0, class_change).alias("classes_opened"),
        sum_if(class_change < 0, -class_change).alias("classes_closed"),
        F.sum(pupil_change).alias("pupil_change"),
        count_if((class_change < 0) & (pupil_change > 0)).alias("closed_while_growing"),
    )


def compute_cohort_progression(schools: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Compare each grade's pupil count with the next grade's count a year later, per year and social band."""

    def build_metrics(transition: tuple[str, str]) -> dict[str, object]:
        pupils_before = col(f"eleves_{transition[0]}")
        pupils_after = col(f"next.eleves_{transition[1]}")
        has_valid_counts = (pupils_before > 0) & (pupils_after >= 0)
        return {
            "from_grade": transition[0],
            "to_grade": transition[1],
            "schools": count_if(has_valid_counts),
            "pupils_before": sum_if(has_valid_counts, pupils_before),
            "pupils_after": sum_if(has_valid_counts, pupils_after),
        }

    year_pairs = _with_next_year(
        schools, enrolment, [f"eleves_{grade}" for _, grade in GRADE_TRANSITIONS]
    )
    cohorts = year_pairs.groupBy("annee", "categorie_ips").agg(
        explode_records(map(build_metrics, GRADE_TRANSITIONS))
    )
    rate = col("pupils_after") / col("pupils_before")
    return cohorts.filter(col("schools") > 0).withColumn("progression_rate", rate)


def compute_priority_coverage(schools: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Compute the count and share of low-band schools with priority status per year, level and académie."""
    is_low_band = col("categorie_ips") == SOCIAL_BANDS[0]
    is_priority = has_priority()
    return (
        join_records(schools, enrolment)
        .filter(is_priority | (col("education_prioritaire") == NO_PRIORITY_STATUS))
        .groupBy("annee", "niveau", "academie")
        .agg(
            count("*").alias("schools"),
            count_if(is_low_band).alias("low_schools"),
            count_if(is_priority).alias("priority_schools"),
            count_if(is_low_band & is_priority).alias("covered_schools"),
            sum_if(is_low_band & ~is_priority, "nombre_eleves").alias(
                "uncovered_eleves"
            ),
        )
        .withColumn("coverage", try_divide("covered_schools", "low_schools"))
    )


def _with_next_year(
    schools: DataFrame, enrolment: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join schools to enrolment and add next year's `columns` as a `next` struct, dropping rows with no next year."""
    joined = join_records(schools, enrolment, "right").withColumn(
        "next", next_year_value(struct(*columns), SCHOOL_KEY)
    )
    return joined.filter(all_not_null(["categorie_ips", "next"]))
