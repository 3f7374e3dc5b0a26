"""Class size regressions. The input is joined école records that have a `class_size`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, log, sort_array

from cartable.functions.labels import has_priority, indicator, is_private
from cartable.operators.conform import create_literal_df
from cartable.operators.regression import fit_ols, fit_fixed_effects_slope
from cartable.sources.scratch import materialise

# Reference year for the intercept.
BASE_YEAR = 2020

# Maps each two-way fixed effects model to its group column. The other fixed effect is always the year.
FIXED_EFFECTS = {"commune_year": "code_insee", "school_year": "uai"}


def fit_class_size_regression(records: DataFrame) -> DataFrame:
    """Regress class size on each term by OLS and return the coefficients, all null if the solution is not unique."""
    terms = {
        "ips": col("ips_indice"),
        "log_eleves": log("nombre_eleves"),
        "private": indicator(is_private()),
        "priority": indicator(has_priority()),
        "annee": col("annee") - BASE_YEAR,
    }
    fit = fit_ols(records.withColumns(terms), "class_size", list(terms))
    coefficients = {"intercept": fit.intercept, **(fit.slopes or dict.fromkeys(terms))}
    rows = [
        (term, coefficient, fit.row_count, fit.r_squared)
        for term, coefficient in coefficients.items()
    ]
    return create_literal_df(
        records.sparkSession,
        rows,
        "term string, coefficient double, row_count long, r_squared double",
    )


def estimate_index_effect(records: DataFrame) -> DataFrame:
    """Estimate the slope of class size on the social index: pooled, within communes and within schools."""
    panel_df = materialise(
        records.select("annee", *FIXED_EFFECTS.values(), "ips_indice", "class_size")
    )
    pooled_fit = fit_ols(panel_df, "class_size", ["ips_indice"])
    years = panel_df.agg(sort_array(collect_set("annee"))).first()[0]
    slopes = {"pooled": pooled_fit.slopes and pooled_fit.slopes["ips_indice"]}
    for model, group_col in FIXED_EFFECTS.items():
        slopes[model] = fit_fixed_effects_slope(
            panel_df, "ips_indice", "class_size", group_col, "annee", years
        )
    rows = [(model, pooled_fit.row_count, slope) for model, slope in slopes.items()]
    return create_literal_df(
        records.sparkSession, rows, "model string, row_count long, slope double"
    )
