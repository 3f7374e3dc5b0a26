"""One-year-ahead forecasts of each school's enrolment and each école's risk of losing a class.

Both models are trained on year-over-year changes up to `year`. The following year is read only to
report the actual outcome alongside the prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    nullif,
    try_divide,
    when,
)

from cartable.functions.labels import has_priority, indicator, is_private
from cartable.functions.rows import next_year_value, previous_year_value
from cartable.models.fitting import clip, fit_linear, fit_logistic
from cartable.plans.records import (
    GRADES,
    SCHOOL_KEY,
    SCHOOL_YEAR_KEY,
    join_records,
    with_class_size,
)
from cartable.plans.standardise import COLLEGE, ECOLE
from cartable.sources.datasets import EFFECTIFS_COLLEGE, EFFECTIFS_ECOLE, Dataset
from cartable.sources.scratch import materialise

NURSERY_YEARS = 3
NATIONAL_INDEX = 100

# A record's influence on the fit is capped at that of a school with this many pupils.
LARGE_SCHOOL = 2_000


def pupil_forecast(schools: DataFrame, enrolled: DataFrame, year: int) -> DataFrame:
    """Return each school's pupil count in `year`, with the predicted and reported counts for the following year."""
    pupils = col("pupils")

    def compute_clipped_delta(value: Column) -> Column:
        return clip(value - pupils, -pupils / 2, pupils / 2)

    features = {
        "size": pupils,
        "turnover": compute_clipped_delta(pupils + col("turnover")),
        "back_to_last_year": compute_clipped_delta(
            previous_year_value(pupils, SCHOOL_KEY)
        ),
        "back_to_usual": compute_clipped_delta(_cumulative_mean(pupils)),
        "social_pull": pupils * col("social_position"),
    }
    history_df = materialise(
        _prepare_records(schools, enrolled, year + 1).select(
            *SCHOOL_YEAR_KEY,
            "nombre_eleves",
            "pupils",
            *(feature.alias(name) for name, feature in features.items()),
            compute_clipped_delta(next_year_value(pupils, SCHOOL_KEY)).alias("change"),
            next_year_value("nombre_eleves", SCHOOL_KEY).alias("reported_next"),
        )
    )
    interactions = [
        when(col("niveau") == level, col(name))
        for level in (ECOLE, COLLEGE)
        for name in features
    ]
    # Down-weight larger schools because the variance of a pupil count grows with its size.
    weight = least(1 / pupils, LARGE_SCHOOL / pupils**2)
    predicted_change = fit_linear(
        history_df.filter(col("annee") < year), interactions, col("change"), weight
    )
    return history_df.filter(col("annee") == year).select(
        "niveau",
        "uai",
        col("nombre_eleves").alias(f"pupils_{year}"),
        col("reported_next").alias(f"pupils_{year + 1}"),
        greatest(pupils + predicted_change, lit(0.0)).alias(f"predicted_{year + 1}"),
    )


def closure_risk(schools: DataFrame, enrolled: DataFrame, year: int) -> DataFrame:
    """Return each école's probability of having fewer classes in `year + 1`, along with the actual outcome."""
    pupils = col("pupils")
    classes = col("nombre_classes")
    expected_pupils = pupils + coalesce("turnover", lit(0))
    mean_class_size = _cumulative_mean(pupils / classes)
    features = {
        "single_class": indicator(classes == 1),
        "log_classes": log(classes),
        "expected_class_size": clip(expected_pupils / classes, 10, 35),
        "usual_class_size": clip(mean_class_size, 10, 35),
        "spare_classes": clip(classes - pupils / mean_class_size, -3, 3),
        "expected_spare_classes": clip(
            classes - expected_pupils / mean_class_size, -3, 3
        ),
        "classes_just_opened": clip(
            classes - previous_year_value(classes, SCHOOL_KEY), -2, 2
        ),
        "social_position": col("social_position"),
        "private": indicator(is_private()),
        "priority": indicator(has_priority()),
    }
    history_df = materialise(
        _prepare_records(schools, with_class_size(enrolled), year + 1).select(
            *SCHOOL_YEAR_KEY,
            classes,
            *(feature.alias(name) for name, feature in features.items()),
            (next_year_value(classes, SCHOOL_KEY) < classes).alias("lost_class"),
        )
    )
    risk = fit_logistic(
        history_df.filter(col("annee") < year),
        [col(name) for name in features],
        col("lost_class"),
    )
    return history_df.filter(col("annee") == year).select(
        "uai", classes.alias(f"classes_{year}"), "lost_class", risk.alias("risk")
    )


def _prepare_records(
    schools: DataFrame, enrolled: DataFrame, max_year: int
) -> DataFrame:
    """Return enrolment records with `pupils`, `social_position` and `turnover` (estimated intake minus leavers)."""
    year_filter = col("annee") <= max_year
    grade_total = coalesce(
        _grade_total(EFFECTIFS_ECOLE), _grade_total(EFFECTIFS_COLLEGE)
    )
    n_year_groups = sum(
        indicator(col(f"eleves_{grade}") > 0)
        * (NURSERY_YEARS if grade == "maternelle" else 1)
        for grade in GRADES
        if grade != "ulis"
    )
    intake = try_divide(col("in_grades") - col("eleves_ulis"), n_year_groups)
    leavers = nullif(coalesce("eleves_cm2", "eleves_3e"), lit(0))
    derived_cols = {
        "pupils": coalesce("in_grades", "nombre_eleves"),
        "turnover": intake - leavers,
        "social_position": clip(col("ips_indice") / NATIONAL_INDEX - 1, -1, 1),
    }
    records = join_records(
        enrolled.filter(year_filter), schools.filter(year_filter), "left"
    )
    # Reported totals are sometimes 10x too high, so prefer the sum of the grades unless it is over twice the total.
    valid_grade_total = when(
        (grade_total > 0) & (grade_total / 2 <= col("nombre_eleves")), grade_total
    )
    return records.withColumn("in_grades", valid_grade_total).withColumns(derived_cols)


def _grade_total(dataset: Dataset) -> Column:
    """Sum a level's per-grade counts. Returns null if any is missing or negative, as on the other level's records."""
    return when(
        least(*dataset.grades) >= 0,
        sum(col(name).cast("double") for name in dataset.grades),
    )


def _cumulative_mean(value: Column) -> Column:
    window = Window.partitionBy(*SCHOOL_KEY).orderBy("annee")
    return avg(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
