"""Test secret candidate extraction, features and the random forest. All keys and passwords are random or synthetic."""

import random
import string

import pytest

from cartable.llm.secret_scan import (
    PLACEHOLDER_WORDS,
    SecretFilter,
    build_features,
    find_candidates,
    get_frequent_words,
    scan_for_secrets,
)
from tests.llm.made_up import make_dataframe, make_edge_case_rows, make_text, make_words
from tests.support import assert_same_rows

FINDINGS_SCHEMA = (
    "value string, path string, before string, after string, is_secret boolean"
)
DICTIONARY = ["window", "manager", "factory", "request", "handler", "default"]


def finding(number):
    """Generate a labelled finding. Each type of false positive differs from a true secret in only one respect."""
    rng = random.Random(number)

    def make_random_string(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randint(18, 28)))

    key = make_random_string(string.ascii_letters + string.digits)
    before = f"{make_text(number, 4)} password="
    value, path, before, is_secret = [
        (key, "app/main.py", before, True),
        (make_random_string(string.ascii_lowercase), None, before, True),
        ("".join(rng.sample(DICTIONARY, 3)), None, before, False),
        (key, "tests/main.py", before, False),
        (key, "app/main.py", "checksum=", False),
        (make_random_string("x"), "app/main.py", before, False),
        (make_random_string(string.ascii_lowercase), None, make_text(number, 4), False),
    ][number % 7]
    return value, path, before, rng.choice([None, make_text(-number, 4)]), is_secret


@pytest.fixture(scope="module")
def secret_filter(spark):
    findings = [
        *map(finding, range(300)),
        (None, None, None, None, True),
        ("abc123xyz", None, None, None, None),
    ]
    return SecretFilter.fit(
        spark.createDataFrame(findings, FINDINGS_SCHEMA), DICTIONARY
    )


def test_candidates_include_position_and_context(spark):
    text = (
        'plain words, nothing 12345\nMY_SERVICE_SECRET_KEY = "p@ss!word" then ab12cd34.'
    )
    candidates_df = find_candidates(
        make_dataframe(spark, [(1, text)]).withColumnRenamed("source", "path")
    ).drop("doc_id", "path")
    expected = [
        (2, 1, "MY_SERVICE_SECRET_KEY", "", ' = "'),
        (2, 2, "p@ss!word", 'MY_SERVICE_SECRET_KEY = "', '" then '),
        (2, 3, "ab12cd34", 'p@ss!word" then ', "."),
    ]
    assert_same_rows(candidates_df, expected)


def test_coverage_is_fraction_of_characters_in_dictionary_words(spark):
    dictionary = [
        word for word in make_words("dictionary", 300) if len(word) >= 3
    ] + PLACEHOLDER_WORDS.split()
    values = [
        "7".join(["".join(make_words(n, 4)), "".join(make_words(-n, 2)).upper()])
        for n in range(1, 40)
    ]

    def compute_coverage(value):
        spans = (
            range(i, i + len(w))
            for w in dictionary
            for i in range(len(value))
            if value.startswith(w, i)
        )
        return len({pos for span in spans for pos in span}) / len(value)

    values_df = spark.createDataFrame([(value,) for value in values], "value string")
    coverage_df = values_df.select(
        "value", build_features(dictionary)["dictionary_coverage"]
    )
    assert_same_rows(
        coverage_df, [(value, compute_coverage(value.lower())) for value in values]
    )


def test_random_forest_is_accurate_on_held_out_findings(spark, secret_filter):
    scored_rows = secret_filter.score(
        spark.createDataFrame(map(finding, range(300, 600)), FINDINGS_SCHEMA)
    ).collect()
    assert sum((row.score >= 0.5) == row.is_secret for row in scored_rows) >= 0.97 * 300


def test_scan_flags_secret_without_exposing_its_value(spark, secret_filter):
    key = finding(700)[0]
    rows = [
        *[(1, f"checksum={key}\nthe password={key}", None, None)] * 2,
        (2, f"password={key}", None, "tests/a.py"),
    ]
    docs_df = make_dataframe(spark, rows + make_edge_case_rows()).withColumnRenamed(
        "source", "path"
    )
    findings = scan_for_secrets(docs_df, secret_filter).collect()
    expected = [*[(1, 1, False), (1, 2, True)] * 2, (2, 1, False), (9006, 1, False)]
    assert_same_rows(
        [(row.doc_id, row.line_no, row.is_secret) for row in findings], expected
    )
    assert key not in str(findings)


def test_filter_keeps_all_findings_when_trained_on_single_class(spark):
    untrained_filter = SecretFilter.fit(
        spark.createDataFrame([finding(2)], FINDINGS_SCHEMA), []
    )
    assert (
        untrained_filter.score(spark.createDataFrame([finding(2)], FINDINGS_SCHEMA))
        .first()
        .score
        == 1
    )


def test_get_frequent_words_breaks_ties_alphabetically(spark):
    assert get_frequent_words(
        make_dataframe(spark, [(1, "two one two ab ab ab zed"), (2, None)]), 2
    ) == ["two", "one"]
