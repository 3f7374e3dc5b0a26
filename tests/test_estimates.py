"""Sketch estimates stay within their error bounds, including on inputs too large for exact results."""

from collections import Counter

import numpy as np
import pytest

from cartable.analysis.distribution import estimate_deciles
from cartable.catalogue import JOBS
from cartable.definitions import render_definition
from cartable.operators.sketches import estimate_distinct_counts, find_frequent_keys
from tests.support import run_sql

DATA_FIXTURES = ["sample_data", "awkward_data", "no_data"]


def assert_deciles(estimates, values):
    assert [row.decile for row in estimates] == list(range(1, 10))
    assert [row.ips_estimate for row in estimates] == sorted(
        row.ips_estimate for row in estimates
    )
    for row in estimates:
        assert row.row_count == len(values) and row.ips_estimate in values
        assert (values < row.ips_estimate).sum() <= (row.decile / 10 + 0.01) * len(
            values
        ) + 1
        assert (values <= row.ips_estimate).sum() >= (row.decile / 10 - 0.01) * len(
            values
        ) - 1


def assert_frequent(estimates, counts):
    row_count = counts.total()
    assert {
        key for key, count in counts.items() if count >= 0.002 * row_count
    } <= estimates.keys()
    assert all(
        counts[key] >= 0.001 * row_count >= abs(estimate - counts[key])
        for key, estimate in estimates.items()
    )


@pytest.mark.parametrize("folder", DATA_FIXTURES)
def test_approx_school_counts_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    select_list = "coalesce(academie, 'TOTAL'), [count(DISTINCT nom_etablissement), count(DISTINCT uai)]"
    query = f"SELECT {select_list} FROM ({render_definition('silver_build')}) GROUP BY ROLLUP (academie)"
    exact_counts = dict(run_sql(query, data_dir).fetchall())
    rows = JOBS["approx_school_counts"](spark, data_dir).collect()
    assert sorted(row.academie for row in rows) == sorted(exact_counts)
    for zone_level, academie, *estimates in rows:
        assert zone_level == ("national" if academie == "TOTAL" else "academie")
        assert estimates == pytest.approx(exact_counts[academie], rel=0.05, abs=2)


@pytest.mark.parametrize("folder", DATA_FIXTURES)
def test_approx_ips_deciles_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ips_pdf = (
        run_sql(render_definition("standardise_ips"), data_dir)
        .df()
        .dropna(subset=["rentree_scolaire", "ips_indice"])
    )
    groups = ips_pdf.groupby(["niveau", "rentree_scolaire"]).ips_indice
    rows = sorted(JOBS["approx_ips_quantiles"](spark, data_dir).collect())
    assert len(rows) == 9 * len(groups)
    for group, values in groups:
        assert_deciles([row for row in rows if row[:2] == group], values.to_numpy())


@pytest.mark.parametrize("folder", DATA_FIXTURES)
def test_approx_hot_join_keys_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    audit_rows = (
        run_sql(render_definition("reconcile_key_audit"), data_dir)
        .filter("effectifs_rows > 0")
        .fetchall()
    )
    rows = JOBS["approx_hot_join_keys"](spark, data_dir).collect()
    for level in ("ecole", "college"):
        estimates = {row[:4]: row.approx_rows for row in rows if row.niveau == level}
        assert_frequent(
            estimates,
            Counter({row[:4]: row[5] for row in audit_rows if row[0] == level}),
        )


def test_distinct_total_counts_values_shared_by_groups_once(spark):
    df = spark.range(2_000_000).selectExpr(
        "id div 1000000 AS half", "string(id % 1200000) AS value"
    )
    estimates = (
        estimate_distinct_counts(df, "half", {"values": "value"})
        .orderBy("is_total")
        .collect()
    )
    assert [row["values"] for row in estimates] == pytest.approx(
        [1_000_000, 1_000_000, 1_200_000], rel=0.03
    )


def test_estimates_deciles_of_high_cardinality_column(spark):
    ips_df = spark.range(300_000).selectExpr(
        "'ecole' AS niveau", "'2020' AS rentree_scolaire", "sqrt(id) AS ips_indice"
    )
    assert_deciles(
        sorted(estimate_deciles(ips_df).collect()), np.sqrt(np.arange(300_000))
    )


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN concat('É', int(sqrt(id) / 3)) ELSE string(id) END"
    df = spark.range(300_000).selectExpr("'all' AS source", f"{key_expr} AS key")
    estimates = {
        row.key: row.approx_rows
        for row in find_frequent_keys(df, ["source"], ["key"], share=0.002).collect()
    }
    assert_frequent(estimates, Counter(dict(df.groupBy("key").count().collect())))
