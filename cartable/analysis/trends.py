"""Year-over-year trends and regression of school size on the social position index (IPS)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from cartable.functions.aggregates import (
    stable_weighted_mean,
    weighted_covariance,
    weighted_mean,
    weighted_variance,
)
from cartable.functions.rows import (
    explode_records,
    next_year_value,
    previous_year_value,
)
from cartable.operators.copies import COPIES_COLUMN, as_counted
from cartable.plans.records import SCHOOL_KEY

ABSENT = "Absent"


def regress_size_on_index(silver: DataFrame) -> DataFrame:
    """Regress pupil count on IPS per académie (OLS). Slope, intercept and correlation are null where undefined."""
    x, y = "ips_indice", "effectifs"
    covariance = weighted_covariance(x, y, COPIES_COLUMN)
    variance_x = weighted_variance(x, COPIES_COLUMN)
    variance_y = weighted_variance(y, COPIES_COLUMN)
    slope = try_divide(covariance, variance_x)
    return (
        as_counted(silver)
        .groupBy("academie")
        .agg(
            F.sum(COPIES_COLUMN).alias("row_count"),
            slope.alias("slope"),
            (
                stable_weighted_mean(y, COPIES_COLUMN)
                - slope * weighted_mean(x, COPIES_COLUMN)
            ).alias("intercept"),
            try_divide(covariance, sqrt(variance_x * variance_y)).alias("correlation"),
        )
    )


def compute_yearly_pupil_growth(schools: DataFrame) -> DataFrame:
    """Compute pupil totals and year-over-year growth per académie, level, social band and year."""
    group_keys = ("academie", "niveau", "categorie_ips")
    totals = schools.groupBy(*group_keys, "annee").agg(
        count("*").alias("schools"), F.sum("effectifs").alias("total_eleves")
    )
    growth = (col("total_eleves") - col("previous_eleves")) / col("previous_eleves")
    return totals.withColumn(
        "previous_eleves", previous_year_value("total_eleves", group_keys)
    ).withColumn("growth_rate", growth)


def decompose_index_change(schools: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in pupil-weighted IPS into four effects, per académie and level.

    Starting from the previous year's mean: remove exiting schools, update the IPS of continuing schools, update
    their pupil counts, then add entering schools. Each effect is the change in the mean at one step.
    Years with no continuing schools are omitted.
    """
    group_keys = ("academie", "niveau")
    school_keys = (*SCHOOL_KEY, "academie")
    lagged = schools.withColumns(
        {
            "old_ips": previous_year_value("ips_indice", school_keys),
            "old_pupils": previous_year_value("effectifs", school_keys),
        }
    )
    means = lagged.groupBy(*group_keys, "annee").agg(
        count("old_ips").alias("continuing_schools"),
        weighted_mean("old_ips", "old_pupils").alias("after_exits"),
        weighted_mean("ips_indice", "old_pupils").alias("after_index"),
        weighted_mean("ips_indice", when(isnotnull("old_ips"), col("effectifs"))).alias(
            "after_shifts"
        ),
        weighted_mean("ips_indice", "effectifs").alias("ips_after"),
    )
    means_with_baseline = means.withColumn(
        "ips_before", previous_year_value("ips_after", group_keys)
    )
    return means_with_baseline.filter(col("continuing_schools") > 0).select(
        *group_keys,
        "annee",
        "continuing_schools",
        "ips_before",
        "ips_after",
        (col("after_exits") - col("ips_before")).alias("exit_effect"),
        (col("after_index") - col("after_exits")).alias("index_effect"),
        (col("after_shifts") - col("after_index")).alias("shift_effect"),
        (col("ips_after") - col("after_shifts")).alias("entry_effect"),
    )


def count_band_transitions(schools: DataFrame) -> DataFrame:
    """Count schools that keep or change band, enter or exit, between consecutive years that both have data."""
    with_adjacent_years = schools.select(
        "*",
        previous_year_value("categorie_ips", SCHOOL_KEY).alias("last_band"),
        previous_year_value("effectifs", SCHOOL_KEY).alias("last_pupils"),
        next_year_value("annee", SCHOOL_KEY).isNull().alias("vanishes"),
    )
    incoming_transition = {
        "happens": True,
        "annee": col("annee"),
        "from_band": coalesce("last_band", lit(ABSENT)),
        "to_band": col("categorie_ips"),
        "before": coalesce("last_pupils", lit(0)),
        "after": col("effectifs"),
    }
    exit_transition = {
        "happens": col("vanishes"),
        "annee": col("annee") + 1,
        "from_band": col("categorie_ips"),
        "to_band": ABSENT,
        "before": col("effectifs"),
        "after": 0,
    }
    transitions = (
        with_adjacent_years.select(
            "niveau", explode_records([incoming_transition, exit_transition])
        )
        .filter("happens")
        .groupBy("niveau", "annee", "from_band", "to_band")
        .agg(
            count("*").alias("schools"),
            F.sum("before").alias("pupils_before"),
            F.sum("after").alias("pupils_after"),
        )
    )
    window = Window.partitionBy("niveau", "annee")
    has_both_years = bool_or(col("from_band") != ABSENT).over(window) & bool_or(
        col("to_band") != ABSENT
    ).over(window)
    share = col("schools") / F.sum("schools").over(
        Window.partitionBy("niveau", "annee", "from_band")
    )
    valid_transitions = transitions.withColumn("comparable", has_both_years).filter(
        "comparable"
    )
    return valid_transitions.select(*transitions.columns, share.alias("move_share"))
