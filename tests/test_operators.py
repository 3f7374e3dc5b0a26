"""Unit tests for the generic operators, using inputs small enough to verify by hand or by brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from cartable.functions.aggregates import (
    stable_weighted_mean,
    weighted_covariance,
    weighted_variance,
)
from cartable.operators.cleaning import (
    get_incomplete_rows,
    deduplicate_by_key,
    drop_incomplete_rows,
)
from cartable.operators.conform import prefix_columns, project_as, union_tagged
from cartable.operators.copies import count_copies, expand_copies
from cartable.operators.graph import find_roots, connected_components
from cartable.operators.grid import salted_join
from cartable.operators.joins import lookup_join
from cartable.operators.profiling import preview, profile_columns
from cartable.operators.ranks import exact_quantile, with_cumulative_weight
from cartable.operators.similarity import find_nearest_names
from cartable.operators.star import Dimension, IntegrityError, check_foreign_keys
from tests.support import assert_same_rows


def test_prefix_and_project_handle_special_characters_in_column_names(spark):
    df = spark.range(1).select(lit(1).alias("Écart-type I.P.S."), lit(2).alias("a`b"))
    projected_df = project_as(
        prefix_columns(df, "x"), {"second": "x_a`b", "first": "x_Écart-type I.P.S."}
    )
    assert projected_df.first().asDict() == {"second": 2, "first": 1}


def test_union_tagged_resolves_by_name_and_rejects_missing_columns(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    assert_same_rows(
        union_tagged({"x": df, "y": df.select("b", "a")}, "part"),
        [("x", 1, 2), ("y", 1, 2)],
    )
    with pytest.raises(AnalysisException):
        union_tagged({"x": df, "y": df.drop("b")}, "part")


def test_splits_input_into_complete_and_incomplete_rows(spark):
    rows = [(1, "", 1.0), (2, None, 1.0), (3, "a", float("nan")), (4, None, None)]
    df = spark.createDataFrame(rows, "id int, s string, x double")
    assert_same_rows(drop_incomplete_rows(df), [(1, "", 1.0)])
    assert_same_rows(drop_incomplete_rows(df, ["x"]).select("id"), [(1,), (2,)])
    assert_same_rows(
        get_incomplete_rows(df).select("id", "null_columns"),
        [(2, "s"), (3, "x"), (4, "s,x")],
    )


def test_deduplicate_keeps_one_whole_row_per_key(spark):
    df = spark.createDataFrame(
        [(1, 5, None), (1, 5, "a"), (1, 4, "z"), (1, None, "z")],
        "id int, n int, s string",
    )
    assert_same_rows(deduplicate_by_key(df, ["id"], ["n", "s"]), [(1, 5, "a")])
    assert_same_rows(
        deduplicate_by_key(df, ["id"], ["n", "s"], F.min), [(1, None, "z")]
    )


@pytest.mark.parametrize("in_place", [1, 10, 1000])
def test_expand_and_count_copies_round_trip(spark, in_place):
    counts_df = spark.range(0, 150).withColumn("copies", col("id"))
    assert_same_rows(
        count_copies(expand_copies(counts_df, in_place)), counts_df.filter("copies > 0")
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(
            spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"]
        )


@pytest.mark.parametrize("how", ["inner", "left_outer", "right_outer", "full_outer"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_counts = {
        "hot": (40, 25),
        "left_hot": (30, 1),
        "left": (30, 0),
        "right": (0, 30),
        "rare": (1, 2),
        None: (20, 20),
    }
    left_df, right_df = (
        spark.createDataFrame(
            [
                (key, n % 7)
                for key, counts in key_counts.items()
                for n in range(counts[side])
            ],
            ["key", name],
        )
        for side, name in enumerate(["a", "b"])
    )
    expected_df = left_df.join(right_df, "key", how).select(
        "key", "a", isnotnull("a"), "b", isnotnull("b")
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how, rows_per_slice=2), expected_df
    )


def test_preview_orders_by_value_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(10, "a"), (9, None), (None, "a"), (9, "é"), (9, "Z"), (9, "Z")],
        "n int, s string",
    )
    assert_same_rows(
        preview(df), [(1, "9;Z"), (2, "9;Z"), (3, "9;é"), (4, "9;"), (5, "10;a")]
    )


def test_column_profile_counts_code_points(spark):
    df = spark.createDataFrame(
        [(-12, "🌼é"), (-12, ""), (None, None)], "n int, s string"
    )
    assert_same_rows(profile_columns(df), [("n", 3, 1, 1, 6), ("s", 3, 1, 2, 2)])
    assert_same_rows(
        profile_columns(df.limit(0)), [("n", 0, 0, 0, 0), ("s", 0, 0, 0, 0)]
    )


@pytest.mark.parametrize(
    "used, offered", [([1, 3], [1, 2]), ([1], [1, 1]), ([None], [None])]
)
def test_foreign_key_must_match_exactly_one_dimension_row(spark, used, offered):
    fact_df, dim_df = (
        spark.createDataFrame([(key,) for key in keys], "day_key long")
        for keys in (used, offered)
    )
    with pytest.raises(IntegrityError):
        check_foreign_keys(fact_df, {Dimension("day", ()): dim_df})


def test_weighted_moments_are_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(1)
    x = 1e6 + rng.normal(size=300)
    y = rng.normal(size=300)
    weights = rng.integers(1, 9, size=300)
    rows = [
        ("spread", *row) for row in zip(x.tolist(), (x + y).tolist(), weights.tolist())
    ]
    rows += [("flat", 98.7, 0.1, weight) for weight in weights.tolist()]
    moments_df = (
        spark.createDataFrame(rows, "g string, x double, y double, w int")
        .groupBy("g")
        .agg(
            F.sum("w").alias("weight"),
            stable_weighted_mean("x", "w").alias("mean_x"),
            weighted_variance("x", "w").alias("variance_x"),
            weighted_variance("y", "w").alias("variance_y"),
            weighted_covariance("x", "y", "w").alias("covariance"),
        )
    )
    constant, varying = moments_df.orderBy("g").collect()
    expected = np.cov(x, x + y, fweights=weights, bias=True).flat[[0, 1, 3]]
    assert [
        varying.variance_x,
        varying.covariance,
        varying.variance_y,
    ] == pytest.approx(expected, rel=1e-8)
    assert (
        constant.mean_x,
        constant.variance_x,
        constant.covariance,
        constant.weight,
    ) == (98.7, 0.0, 0.0, weights.sum())


def test_histogram_quantiles_match_raw_observation_quantiles(spark):
    rng = random.Random(2)
    sizes = {"a": 1, "b": 2, None: 200}
    groups = {
        name: {rng.uniform(-3, 3): rng.randint(1, 5) for _ in range(size)}
        for name, size in sizes.items()
    }
    rows = [
        (g, *value_count)
        for g, counts in groups.items()
        for value_count in counts.items()
    ]
    histogram_df = spark.createDataFrame(rows, "g string, x double, n long")
    fractions = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "most": 1.0}
    expected = [
        (
            g,
            *np.quantile(
                np.repeat(list(counts), list(counts.values())), list(fractions.values())
            ).tolist(),
        )
        for g, counts in groups.items()
    ]
    quantiles = (
        exact_quantile("x", fraction).alias(name)
        for name, fraction in fractions.items()
    )
    assert_same_rows(
        with_cumulative_weight(histogram_df, ["g"], "x", "n")
        .groupBy("g")
        .agg(*quantiles),
        expected,
    )


def test_find_roots_resolves_long_and_short_chains(spark):
    edges_df = (
        spark.range(1, 3000)
        .filter("id != 2990")
        .selectExpr("id AS node", "id - 1 AS parent")
    )
    expected = [(node, 0, node) for node in range(1, 2990)] + [
        (node, 2990, node - 2990) for node in range(2991, 3000)
    ]
    assert_same_rows(find_roots(edges_df), expected)


def test_find_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_roots(
            spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "node int, parent int")
        )


def test_connected_components_match_brute_force(spark):
    rng = random.Random(4)
    edges = list(itertools.pairwise(rng.sample(range(200), 200)))
    edges += [(399, leaf) for leaf in range(300, 399)] + [
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)]
    component = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component[a] | component[b]
        component |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in component.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def edit_distance(a, b):
    costs = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("block_size", [1, 32])
def test_nearest_names_match_brute_force(spark, block_size):
    rng = random.Random(5)

    def random_string(max_len):
        return "".join(rng.choices("abÉé🌼", k=rng.randint(0, max_len)))

    def add_typos(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(name) + 1)
            name = name[:pos] + random_string(1) + name[pos + rng.randint(0, 1) :]
        return name

    name_specs = {"short": ("", 4), "shared_start": ("ECOLE DU ", 9)}
    candidates = [
        (group, prefix + random_string(max_len))
        for group, (prefix, max_len) in name_specs.items()
        for _ in range(70)
    ]
    names = [(group, add_typos(name)) for group, name in candidates * 2] + [
        ("elsewhere", "ab")
    ]
    expected = []
    for group, name in set(names):
        distances = [
            (edit_distance(name.upper(), other.upper()), other)
            for town, other in candidates
            if town == group
        ]
        distance, nearest = min(
            (pair for pair in distances if pair[0] <= 2), default=(None, None)
        )
        expected.append((group, name, nearest, distance))
    names, candidates = (
        spark.createDataFrame(rows, "town string, name string")
        for rows in (names, candidates)
    )
    assert_same_rows(
        find_nearest_names(names, candidates, ["town"], block_size), expected
    )
