"""Validate exact regressions against dense least squares, and predictive models against held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from cartable.catalogue import JOBS
from cartable.definitions import render_definition
from cartable.models.imputation import impute_index
from cartable.models.next_year import closure_risk, pupil_forecast
from cartable.operators.regression import fit_ols, fit_fixed_effects_slope
from cartable.plans.data import SchoolData
from tests.made_up import enrolment_row, index_row, write_tables
from tests.support import assert_same_rows, run_sql

ENROLMENT_SQL = f"({render_definition('dedup_enrolment')})"
PAIRS_SQL = f"""SELECT *, nombre_eleves / nombre_classes AS class_size
            FROM ({render_definition("paired_records")}) WHERE nombre_classes > 0"""

# Maps each predictive job to (prediction column, reference SQL for all other columns).
PREDICTIONS = {
    "enrolment_forecast": (
        "predicted_2023",
        f"""SELECT niveau, uai, max(nombre_eleves) FILTER (annee = 2022) AS known,
                   max(nombre_eleves) FILTER (annee = 2023)
            FROM {ENROLMENT_SQL} GROUP BY niveau, uai HAVING known IS NOT NULL""",
    ),
    "class_closure_risk": (
        "risk",
        f"""SELECT uai, max(nombre_classes) FILTER (annee = 2022) AS known,
                   max(nombre_classes) FILTER (annee = 2023) < known
            FROM {ENROLMENT_SQL} WHERE nombre_classes > 0 GROUP BY uai HAVING known IS NOT NULL""",
    ),
    "ips_imputation": (
        "ips_estimate",
        f"""SELECT niveau, uai, annee, if(ips_indice IS NULL, 'missing', 'held_out'), ips_indice
            FROM {ENROLMENT_SQL} LEFT JOIN ({render_definition("dedup_school_years")}) USING (niveau, uai, annee)
            WHERE ips_indice IS NULL OR uai[-1] BETWEEN 'A' AND 'E'""",
    ),
    "school_profile_clusters": (
        "profile",
        f"""SELECT DISTINCT ON (uai) uai, annee, ips_indice, nombre_eleves, class_size
            FROM ({PAIRS_SQL}) ORDER BY annee DESC""",
    ),
}


def least_squares(features, target):
    design_matrix = np.column_stack(features).astype(float)
    coefficients = np.linalg.lstsq(design_matrix, target, rcond=1e-10)[0]
    return coefficients.tolist(), float(
        1 - np.var(target - design_matrix @ coefficients) / np.var(target)
    )


@pytest.fixture(scope="module")
def one_school(tmp_path_factory):
    enrolment = [enrolment_row(rentree_scolaire=year) for year in (2020, 2021, 2022)]
    return write_tables(
        tmp_path_factory.mktemp("one_school"),
        ips_ecole=[index_row()],
        effectifs_ecole=enrolment,
    )


@pytest.mark.parametrize("folder", ["sample_data", "awkward_data"])
def test_class_size_regression_matches_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = run_sql(PAIRS_SQL, data_dir).df()
    terms = {
        "intercept": np.ones(len(pairs)),
        "ips": pairs.ips_indice,
        "log_eleves": np.log(pairs.nombre_eleves),
        "private": pairs.secteur.str.lower().str.startswith("priv"),
        "priority": pairs.education_prioritaire.isin(["REP", "REP+"]),
        "annee": pairs.annee - 2020,
    }
    coefficients, r_squared = least_squares(list(terms.values()), pairs.class_size)
    expected = [
        (term, coefficient, len(pairs), r_squared)
        for term, coefficient in zip(terms, coefficients)
    ]
    assert_same_rows(JOBS["class_size_regression"](spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["sample_data", "awkward_data"])
def test_fixed_effects_match_dummy_variable_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = run_sql(PAIRS_SQL, data_dir).df()
    expected = []
    models = {
        "pooled": ["niveau"],
        "commune_year": ["code_insee", "annee"],
        "school_year": ["uai", "annee"],
    }
    for model, effects in models.items():
        indicators = [pd.get_dummies(pairs[name]) for name in effects]
        coefficients, _ = least_squares(
            [pairs.ips_indice, *indicators], pairs.class_size
        )
        expected.append((model, len(pairs), coefficients[0]))
    assert_same_rows(JOBS["ips_effect_fixed_effects"](spark, data_dir), expected)


@pytest.mark.parametrize("folder, rows", [("no_data", 0), ("one_school", 1)])
def test_underdetermined_regressions_return_null_coefficients(
    spark, request, folder, rows
):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        JOBS["class_size_regression"](spark, data_dir).drop("term"),
        [(None, rows, None)] * 6,
    )
    assert_same_rows(
        JOBS["ips_effect_fixed_effects"](spark, data_dir).drop("model"),
        [(rows, None)] * 3,
    )


def test_ols_handles_collinear_and_constant_columns(spark):
    df = spark.range(50).selectExpr(
        "sqrt(id) AS a", "sin(id) AS b", "3 * a - b + 7 AS both", "0.1D AS flat"
    )
    assert fit_ols(df, "flat", ["a", "b", "both"]).slopes is None
    assert fit_ols(df, "both", ["a", "flat"]).slopes is None
    fit = fit_ols(df, "flat", ["a"])
    assert (fit.intercept, fit.slopes, fit.r_squared) == (
        pytest.approx(0.1),
        {"a": 0.0},
        None,
    )


@pytest.mark.parametrize(
    "x, slope",
    [("sin(g)", None), ("sin(g) + sqrt(t)", None), ("sin(id)", pytest.approx(2.5))],
)
def test_slope_requires_variation_not_absorbed_by_fixed_effects(spark, x, slope):
    # Odd and even groups are observed in disjoint periods, so the fixed effects themselves are not identified.
    panel_df = spark.range(90).selectExpr(
        "id", "id div 3 AS g", "id % 3 + 3 * (g % 2) AS t", f"{x} AS x"
    )
    df = panel_df.withColumn("y", expr("2.5 * x + cos(g) + t * t"))
    assert fit_fixed_effects_slope(df, "x", "y", "g", "t", range(6)) == slope


@pytest.mark.parametrize("job", PREDICTIONS)
@pytest.mark.parametrize("folder", ["awkward_data", "one_school", "no_data"])
def test_every_school_gets_a_finite_prediction(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    prediction_col, reference_sql = PREDICTIONS[job]
    rows = JOBS[job](spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows], run_sql(reference_sql, data_dir).fetchall()
    )
    assert all(
        np.isfinite(row[prediction_col]) and row[prediction_col] >= 0 for row in rows
    )


def test_forecast_outperforms_previous_year_baseline(spark, sample_data):
    labelled = JOBS["enrolment_forecast"](spark, sample_data).dropna().toPandas()
    assert len(labelled) > 1000
    mae = (
        labelled[["predicted_2023", "pupils_2022"]]
        .sub(labelled.pupils_2023, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_2023 < mae.pupils_2022


def test_forecast_is_robust_to_outlier_school(spark, sample_data, tmp_path):
    # Synthetic outlier: a school that reports two billion pupils in one year.
    sizes = {2019: 100, 2020: 2_000_000_000, 2021: 100}
    outlier_rows = [
        enrolment_row(rentree_scolaire=year, nombre_eleves=size, eleves_cp=None)
        for year, size in sizes.items()
    ]
    outlier_df = SchoolData.from_folder(
        spark, write_tables(tmp_path, effectifs_ecole=outlier_rows)
    ).enrolment_years()
    data = SchoolData.from_folder(spark, sample_data)
    baseline, with_outlier = (
        {
            row[:2]: row[-1]
            for row in pupil_forecast(
                data.school_years("ips_indice"), enrolment_df, 2022
            ).collect()
        }
        for enrolment_df in (
            data.enrolment_years(),
            data.enrolment_years().unionByName(outlier_df),
        )
    )
    assert with_outlier == pytest.approx(baseline, rel=0.05, abs=1)


def test_closure_risk_meets_auc_threshold_and_is_calibrated(spark, sample_data):
    labelled = JOBS["class_closure_risk"](spark, sample_data).dropna().toPandas()
    n_pos = labelled.lost_class.sum()
    n_neg = (~labelled.lost_class).sum()
    roc_auc = (
        labelled.risk.rank()[labelled.lost_class].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc > 0.7
    assert labelled.risk.max() <= 1 and labelled.risk.mean() == pytest.approx(
        labelled.lost_class.mean(), abs=0.05
    )


def test_imputation_outperforms_mean_baseline_on_held_out_schools(spark, sample_data):
    held_out = JOBS["ips_imputation"](spark, sample_data).dropna().toPandas()
    assert len(held_out) > 1000
    assert (
        np.sqrt(((held_out.ips_estimate - held_out.ips_indice) ** 2).mean())
        < 0.85 * held_out.ips_indice.std()
    )


def test_profile_clusters_are_compact_and_converged(spark, sample_data):
    schools = JOBS["school_profile_clusters"](spark, sample_data).toPandas()
    points = np.column_stack(
        [schools.ips_indice, np.log(schools.nombre_eleves), np.log(schools.class_size)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert sorted(schools.profile.unique()) == list(range(6))
    centroids = [
        points[schools.profile == cluster_id].mean(axis=0) for cluster_id in range(6)
    ]
    distances = np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert (distances.argmin(axis=1) == schools.profile).mean() > 0.97
    assert (
        distances[np.arange(len(points)), schools.profile].sum()
        < 0.5 * (points**2).sum()
    )


@pytest.mark.parametrize("model", [pupil_forecast, closure_risk])
def test_future_years_do_not_leak_into_predictions(spark, awkward_data, model):
    data = SchoolData.from_folder(spark, awkward_data)
    inputs = data.school_years("ips_indice"), data.enrolment_years()
    with_future, without_future = (
        {
            row[:-2]: row[-1]
            for row in model(
                *(df.where(col("annee") <= max_year) for df in inputs), 2021
            ).collect()
        }
        for max_year in (2030, 2021)
    )
    assert with_future == pytest.approx(without_future, rel=1e-6)


def test_held_out_ips_values_do_not_leak_into_imputation(spark, awkward_data):
    data = SchoolData.from_folder(spark, awkward_data)
    shifted_ips = when(col("uai").endswith("A"), col("ips_indice") + 50).otherwise(
        col("ips_indice")
    )
    baseline_df, perturbed_df = (
        impute_index(schools_df, data.enrolment_years()).drop("ips_indice")
        for schools_df in (
            data.school_years(),
            data.school_years().withColumn("ips_indice", shifted_ips),
        )
    )
    assert_same_rows(baseline_df, perturbed_df)
