"""Unit tests for column expressions. All malformed input is synthetic."""

import csv
import itertools
import math
import re
import unicodedata
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cartable.functions.delimited import split_fields
from cartable.functions.labels import assign_band, social_band
from cartable.functions.numbers import leading_year, parse_decimal, parse_integer
from cartable.functions.rows import next_year_value, previous_year_value
from cartable.functions.text import folder_name, pad_code, tidy
from cartable.functions.times import timestamp_literal, seconds_between


@pytest.fixture
def apply(spark):
    def apply(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return dict(df.select("value", column_fn(col("value"))).collect())

    return apply


def test_parse_integer_requires_full_match(apply):
    expected = {"12": 12, " 007 ": 7, "-3": -3, "999999999": 999_999_999}
    expected |= dict.fromkeys(
        ["1234567890", "+1", "1.0", "<5", "n.d.", "1 2", "12\n", "\t12", "", None]
    )
    assert apply(parse_integer, expected) == expected


def test_parse_decimal_accepts_point_or_comma_separator(apply):
    expected = {"98.7": 98.7, " 98,70 ": 98.7, "80": 80.0, "-1,5": -1.5}
    expected |= dict.fromkeys(
        ["NS", "NaN", "Infinity", "1e2", "98.", ".5", "1,2.3", "1d", "", None]
    )
    assert apply(parse_decimal, expected) == expected


def test_parse_decimal_normalises_negative_zero(apply):
    assert math.copysign(1, apply(parse_decimal, ["-0"])["-0"]) == 1


def test_leading_year_requires_four_leading_digits(apply):
    expected = {
        "2019-2020": 2019,
        "2019/2020": 2019,
        "2019": 2019,
        "0012x": 12,
        " 2019": None,
        "201": None,
    }
    assert apply(leading_year, expected) == expected


def test_band_lower_bounds_are_inclusive(apply):
    expected = {
        79.99: "Faible",
        80.0: "Moyen",
        119.99: "Moyen",
        120.0: "Élevé",
        None: "Élevé",
    }
    assert apply(lambda _: social_band("value"), expected, "double") == expected


@pytest.mark.parametrize(
    "cuts, labels", [((1, 2), "ab"), ((2, 1), "abc"), ((1, 1), "abc")]
)
def test_assign_band_rejects_invalid_cuts_or_labels(spark, cuts, labels):
    with pytest.raises(ValueError):
        assign_band(col("value"), cuts, labels)


def test_tidy_normalises_case_whitespace_and_unicode(apply):
    variants = [
        "ÉCOLE DU PRÉ",
        " école\tdu\N{NO-BREAK SPACE}\r\npré ",
        unicodedata.normalize("NFD", "École  du pré"),
    ]
    assert set(apply(tidy, variants).values()) == {"ÉCOLE DU PRÉ"}
    assert set(apply(tidy, ["", " \N{NO-BREAK SPACE}\n", None]).values()) == {None}


def test_tidy_matches_reference_normalisation(apply):
    alphabet = [
        "A",
        "É",
        "é",
        "E\N{COMBINING ACUTE ACCENT}",
        "7",
        "-",
        " ",
        "\n",
        "\N{NO-BREAK SPACE}",
    ]
    texts = ["".join(chars) for chars in itertools.product(alphabet, repeat=4)]
    expected = {
        text: " ".join(unicodedata.normalize("NFC", text).upper().split()) or None
        for text in texts
    }
    assert apply(tidy, texts) == expected


def test_pad_code_pads_without_truncating(apply):
    expected = {"75": "075", "02A": "02A", "9741": "9741", None: None}
    assert apply(lambda code: pad_code(code, 3), expected) == expected


def test_folder_names_are_portable_and_unique_ignoring_case(apply):
    values = [
        "",
        " ",
        "É",
        "é",
        unicodedata.normalize("NFD", "É"),
        "a/b",
        "A/B",
        "x" * 5000,
        "x" * 5001,
        "2019",
    ]
    names = apply(folder_name, values).values()
    assert len({name.lower() for name in names}) == len(values)
    assert all(re.fullmatch(r"[A-Za-z0-9_-]{1,100}", name) for name in names)


def test_split_fields_matches_strict_csv_parser(apply):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a;"', repeat=length)
    ]

    def parse_strict(line):
        fields = next(csv.reader([line], delimiter=";"))
        quoting_variants = [
            [
                '"' + field.replace('"', '""') + '"',
                *([] if set(field) & set(';"') else [field]),
            ]
            for field in fields
        ]
        return (
            fields
            if line in map(";".join, itertools.product(*quoting_variants))
            else None
        )

    assert apply(split_fields, lines) == {line: parse_strict(line) for line in lines}


def test_split_fields_handles_long_lines_without_overflow(apply):
    line = '"' + 'a"";' * 50_000 + '"' + ";b" * 50_000
    assert apply(split_fields, [line, line + '"']) == {
        line: ['a";' * 50_000] + ["b"] * 50_000,
        line + '"': None,
    }


def test_seconds_between_ignores_dst_transition(spark):
    elapsed = seconds_between(
        timestamp_literal(datetime(2024, 3, 31, 2, 30)),
        timestamp_literal(datetime(2024, 3, 31, 5, 0, 0, 250_000)),
    )
    assert spark.range(1).select(elapsed).first()[0] == Decimal("9000.25")


def test_previous_and_next_year_values_are_null_across_gaps(spark):
    rows = [("a", 2018, 1), ("a", 2019, 2), ("a", 2021, 3), ("b", 2020, 4)]
    df = spark.createDataFrame(rows, "id string, annee int, n int")
    actual = (
        df.select("n", previous_year_value("n", ["id"]), next_year_value("n", ["id"]))
        .orderBy("n")
        .collect()
    )
    assert actual == [(1, None, 2), (2, 1, None), (3, None, None), (4, None, None)]
