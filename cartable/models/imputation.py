"""Imputation of missing social index values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    log,
    right,
    when,
)

from cartable.functions.labels import PRIORITY_STATUSES, indicator, is_private
from cartable.models.fitting import clip, fit_linear
from cartable.operators.joins import lookup_join
from cartable.plans.records import (
    OUTPUT_KEY_COLUMNS,
    SCHOOL_KEY,
    SCHOOL_YEAR_KEY,
    join_records,
)
from cartable.plans.standardise import COLLEGE
from cartable.sources.scratch import materialise

# Schools whose identifier ends in one of these letters are held out of training to evaluate the error.
HELD_OUT_LETTERS = ("A", "B", "C", "D", "E")

# The training target is clipped to this range so that outliers such as a `0` or an extra digit do not skew the fit.
INDEX_RANGE = (40, 190)

# (Grouping columns, prior weight), coarsest level first. The weight is how many schools the prior estimate counts as.
SHRINKAGE_LEVELS = (
    (("departement",), 10.0),
    (("commune", "departement"), 1.0),
    (SCHOOL_KEY, 0.05),
)


def impute_index(schools: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Return an `ips_estimate` for every enrolment record whose index is missing or held out.

    A regression predicts the index from school features. Its residuals mostly reflect location, so they are added
    back by hierarchical shrinkage over the département, the commune and the school's other years. Each level
    moves the estimate towards its mean residual, weighted by its number of training schools.
    """
    row_role = (
        when(isnull("ips_indice"), "missing")
        .when(right("uai", lit(1)).isin(*HELD_OUT_LETTERS), "held_out")
        .otherwise("training")
    )
    features = _build_school_features()
    records = materialise(
        join_records(enrolled, schools.select(*SCHOOL_YEAR_KEY, "ips_indice"), "left")
        .withColumns({"row_role": row_role, **features})
        .select(
            *OUTPUT_KEY_COLUMNS,
            "row_role",
            "ips_indice",
            "departement",
            "commune",
            *features,
        )
    )
    train_df = records.filter(col("row_role") == "training")
    target = clip(col("ips_indice"), *INDEX_RANGE)
    baseline = fit_linear(train_df, [col(name) for name in features], target)
    mean_residual = avg(target - baseline).alias("residual")
    residuals_df = materialise(
        train_df.groupBy(*SCHOOL_KEY, "commune", "departement").agg(mean_residual)
    )
    scoring_df = _with_location_effect(
        records.filter(col("row_role") != "training"), residuals_df
    )
    return scoring_df.select(
        *OUTPUT_KEY_COLUMNS,
        "row_role",
        "ips_indice",
        (baseline + col("by_place")).alias("ips_estimate"),
    )


def _build_school_features() -> dict[str, Column]:
    """Build the school feature expressions for an enrolment record, keyed by name."""
    class_size = clip(
        when(col("nombre_classes") > 0, col("nombre_eleves") / col("nombre_classes")),
        10,
        35,
    )
    return {
        "private": indicator(is_private()),
        "college": indicator(col("niveau") == COLLEGE),
        "log_pupils": log("nombre_eleves"),
        "class_size": class_size,
        "class_size_unknown": indicator(class_size.isNull()),
        "ulis_share": clip(col("eleves_ulis") / col("nombre_eleves"), 0, 1),
        **{
            f"priority_{rank}": indicator(col("education_prioritaire") == status)
            for rank, status in enumerate(PRIORITY_STATUSES, 1)
        },
    }


def _with_location_effect(records: DataFrame, residuals_df: DataFrame) -> DataFrame:
    """Add the location effect `by_place`, shrinking each level's mean residual towards the previous estimate."""
    records = records.withColumn("by_place", lit(0.0))
    for group_cols, prior_weight in SHRINKAGE_LEVELS:
        stats_df = residuals_df.groupBy(*group_cols).agg(
            F.sum("residual").alias("total"), count("*").alias("seen")
        )
        smoothed_mean = (col("total") + prior_weight * col("by_place")) / (
            col("seen") + prior_weight
        )
        joined_df = lookup_join(records, stats_df, group_cols, "left")
        records = joined_df.withColumn(
            "by_place", coalesce(smoothed_mean, "by_place")
        ).drop("total", "seen")
    return records
