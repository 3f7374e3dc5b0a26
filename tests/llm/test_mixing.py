"""Test sampling rates against the target mixture and a NumPy implementation of projected gradient descent."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from cartable.llm.mixing import DomainClassifier, sample_copy_count, fit_mixture
from tests.llm.made_up import make_dataframe, make_edge_case_rows, make_text

LANGUAGES = ["north"] * 7 + ["south"] * 2 + ["east"]
MONOLINGUAL_ROWS = [
    (n, make_text(n, 40 + n % 50, LANGUAGES[n % 10]), LANGUAGES[n % 10])
    for n in range(600)
]
MIXED_LANGUAGE_ROWS = [
    (1000 + n, f"{make_text(n, 25 + n, 'south')} {make_text(n, 35 - n, 'east')}", None)
    for n in range(10)
]


@pytest.fixture(scope="module")
def classifier(spark):
    return DomainClassifier.fit(
        make_dataframe(
            spark, [*MONOLINGUAL_ROWS[:300], *MIXED_LANGUAGE_ROWS, (1, None)]
        ).withColumn("domain", col("lang"))
    )


def collect_rate_arrays(rates_df):
    rows = rates_df.collect()
    return tuple(
        np.array([row[column] for row in rows])
        for column in ("n_tokens", "posterior", "rate")
    )


def test_classifier_predicts_held_out_languages_and_splits_posterior_for_mixed_text(
    spark, classifier
):
    posteriors_df = make_dataframe(
        spark, [*MONOLINGUAL_ROWS[300:], MIXED_LANGUAGE_ROWS[5], (1, None)]
    ).select(classifier.membership()["posterior"])
    *monolingual, mixed, empty = (row[0] for row in posteriors_df.collect())
    assert [classifier.domains[np.argmax(posterior)] for posterior in monolingual] == [
        row[2] for row in MONOLINGUAL_ROWS[300:]
    ]
    assert min(mixed[0], mixed[2]) > 0.05
    assert empty == pytest.approx([1 / 3] * 3)


def test_rates_match_projected_gradient_descent_and_meet_targets(spark, classifier):
    targets = {"east": 3, "north": 4, "south": 3, "unknown": 5}
    mixture, rates_df = fit_mixture(
        make_dataframe(spark, [*MONOLINGUAL_ROWS, *MIXED_LANGUAGE_ROWS]),
        classifier,
        targets,
        scale=0.5,
    )
    n_tokens, posteriors, rates = collect_rate_arrays(rates_df)
    target_tokens = np.array([0.3, 0.4, 0.3]) * 0.5 * n_tokens.sum()
    assert (n_tokens * rates) @ posteriors == pytest.approx(target_tokens, rel=1e-3)
    expected = np.full(len(n_tokens), 0.5)
    for _ in mixture.steps:
        expected = np.clip(
            expected
            - posteriors
            @ (
                ((n_tokens * expected) @ posteriors - target_tokens)
                / (n_tokens @ posteriors)
            ),
            0,
            4,
        )
    assert rates == pytest.approx(expected)


def test_rates_stay_within_bounds_when_target_is_infeasible(spark, classifier):
    _, rates_df = fit_mixture(
        make_dataframe(spark, MONOLINGUAL_ROWS),
        classifier,
        {"east": 1},
        max_rate=2,
        max_steps=5,
    )
    _, posteriors, rates = collect_rate_arrays(rates_df)
    is_east = posteriors[:, 0] > 0.5
    assert (
        (rates[is_east] == 2).all()
        and rates.min() == 0
        and rates[~is_east].mean() < 0.05
    )


def test_mixture_replicates_each_row_by_sampled_copy_count(spark, classifier):
    docs_df = make_dataframe(spark, [*MONOLINGUAL_ROWS, *make_edge_case_rows()])
    mixture, rates_df = fit_mixture(docs_df, classifier)
    samples = rates_df.select(
        "key.doc_id", "rate", sample_copy_count(col("rate"), col("key"))
    ).collect()
    mixed_df = mixture.apply(docs_df.repartition(5))
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row[0] for row in samples for _ in range(row[2])
    )
    assert all(abs(rate - count) < 1 for _, rate, count in samples)
    assert sum(row[2] for row in samples) == pytest.approx(
        sum(row.rate for row in samples), rel=0.05
    )


def test_rejects_targets_with_no_weight_on_known_domains(spark, classifier):
    with pytest.raises(ValueError, match="weight"):
        fit_mixture(
            make_dataframe(spark, MONOLINGUAL_ROWS[:5]), classifier, {"unknown": 1}
        )
