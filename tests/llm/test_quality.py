"""Test text statistics against SQL, robust covariance against a sort-based reference, and filtering of injected bad rows."""

import random

import numpy as np
import pytest

from cartable.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality
from cartable.llm.robust_covariance import (
    chi_square_quantile,
    chi_square_cdf,
    fit_robust_covariance,
)
from tests.llm.brute_force import run_reference_sql
from tests.llm.made_up import make_dataframe, make_edge_case_rows, make_text, make_words
from tests.support import assert_same_rows


def test_counts_match_reference_and_small_corpus_uses_only_base_rules(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a ", "a\n", "A ", "é#\t", "\n", " \n", "<|>\r\n"], k=4 * n)
        )
        for n in range(30)
    ]
    texts += [f"a b c d e {make_text(size, size)} a b c d e" for size in (39, 40)] + [
        make_text(9, 9),
        make_text(10, 10),
        "a " * 6,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    quality_df = evaluate_quality(make_dataframe(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )
    assert_same_rows(
        quality_df,
        [
            (*row, not row[-1], None)
            for row in run_reference_sql("text_statistics", rows)
        ],
    )


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.3219, abs=1e-4)


def test_robust_covariance_fits_inliers_of_each_group(spark):
    rng = np.random.default_rng(3)
    points_by_group = {
        group: np.vstack(
            [
                rng.multivariate_normal(mean, [[1, corr], [corr, 1]], 800),
                rng.normal(9, 0.1, (200, 2)),
            ]
        )
        for group, mean, corr in (("a", [0, 0], 0.9), ("b", [-20, 3], -0.5))
    }
    rows = [
        (group, point)
        for group, points in points_by_group.items()
        for point in points.tolist()
    ]
    estimates = fit_robust_covariance(
        spark.createDataFrame(rows, ["group", "point"]), [1e-4] * 2, 0.75, 20
    ).collect()
    assert len(estimates) == 2
    for group, centre, precision in estimates:
        points, inliers = points_by_group[group], points_by_group[group][:800]
        for _ in range(30):
            centred = points - inliers.mean(axis=0)
            inliers = points[
                np.argsort(
                    (centred @ np.linalg.inv(np.cov(inliers.T)) * centred).sum(axis=1)
                )[:750]
            ]
        consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
        assert centre == pytest.approx(inliers.mean(axis=0), abs=0.03)
        assert np.linalg.inv(np.reshape(precision, (2, 2))) == pytest.approx(
            np.cov(inliers.T) * consistency_factor, rel=0.05
        )


def test_outlier_filter_is_per_source_and_robust_to_duplicates(spark):
    def make_menu_text(seed):
        return " | ".join(make_words(seed, 80))

    clean_rows = [(n, make_text(n, 30 + 3 * n).capitalize()) for n in range(80)]
    clean_rows += [(100 + n, make_menu_text(n), "north", "menus") for n in range(200)]
    clean_rows += [
        (400, make_text("rare source"), "north", None),
        (401, make_text("no id") + " #1"),
        (None, make_text("long", 20_000)),
    ]
    bad_rows = [
        (500, make_menu_text("web")),
        (501, make_text("prose"), "north", "menus"),
        (502, "again " * 50),
        (503, None, None, None),
    ]
    bad_rows += [
        (600 + n, "!! ".join(make_words("loud", 80)).upper()) for n in range(150)
    ]
    docs_df = make_dataframe(spark, clean_rows + bad_rows)
    filtered_df = drop_low_quality(docs_df, min_group=30)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id"), [row[:1] for row in clean_rows])
