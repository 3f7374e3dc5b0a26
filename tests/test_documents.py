"""Tests for strict JSON parsing, with Python's parser as the reference. All payloads, valid or not, are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from cartable.operators.documents import explode_top_level_fields
from cartable.updates.feed import parse_messages
from tests.support import assert_same_rows

JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}

VALID_JSON = r'{"uai":"a\"1, }","ips":-98.70e+1,"x":[1,{"y":null,"y":2}],"effectifs" : 12,"z":true,"uai":"\\"}'
JSON_EDGE_CASES = [
    "{}",
    '{"uai":"a"} x',
    '{"uai":"a"}{"uai":"b"}',
    '{"uai":"a"},{"uai":"b"}',
    '{"uai":"a"}],"x":[{}',
    '{}]},"sealed":{"":[{"uai":"a"}',
    '{"uai":"a"}]}}',
    "{'uai':'a'}",
    '{"ips":NaN}',
    '{"ips":01}',
    "{1:2}",
    r'{"uai":"\q}',
    r'{"uai":"x\1}',
    '{"corrupt":"no","":1}',
    '[{"uai":"a"}]',
    "null",
    '""',
    "12",
    "",
    None,
]


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(3)

    def mutate(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 01-.e\t'])
                + text[pos + rng.choice([0, 1, 1, 9]) :]
            )
        return text

    return list(
        {VALID_JSON, *JSON_EDGE_CASES, *(mutate(VALID_JSON) for _ in range(5000))}
    )


def make_messages_df(spark, payloads):
    return spark.createDataFrame(
        [("ips_ecole", text) for text in payloads], "topic string, payload string"
    )


def test_only_single_complete_json_object_is_valid(spark, payloads):
    validity_df = parse_messages(make_messages_df(spark, payloads)).select(
        "payload", "is_valid"
    )
    assert_same_rows(
        validity_df, [(text, parse_json_object(text) is not None) for text in payloads]
    )


def test_exploded_fields_report_type_of_last_value_per_key(spark, payloads):
    fields_df = explode_top_level_fields(
        make_messages_df(spark, payloads), col("payload")
    ).drop("topic")
    objects = {text: parse_json_object(text) or {} for text in payloads}
    expected = [
        (text, name, JSON_TYPE_NAMES[type(value)])
        for text in payloads
        for name, value in objects[text].items()
    ]
    assert_same_rows(fields_df, expected)


def test_unquoted_numbers_preserve_source_text(spark):
    texts = [
        '{"uai":1.50,"ips":12345678.5,"effectifs":1e2}',
        '{"uai":true,"ips":"98,7","effectifs":12}',
    ]
    parsed_df = parse_messages(make_messages_df(spark, texts)).select(
        "uai", "ips_indice", "effectifs"
    )
    assert_same_rows(parsed_df, [("1.50", 12345678.5, None), ("true", 98.7, 12)])


def test_numbers_preserve_source_text_in_any_notation(spark):
    integer_parts = [
        "0",
        "-0",
        "1",
        "-98",
        "4095",
        "999999",
        "1000000",
        "12345678",
        "1" * 25,
    ]
    suffixes = [
        "",
        "e1",
        ".5E-3",
        *(f".{number:0{width}}" for width in (1, 2, 3) for number in range(10**width)),
    ]
    payloads = {
        f'{{"uai" : {integer}{suffix} }}': integer + suffix
        for integer in integer_parts
        for suffix in suffixes
    }
    assert_same_rows(
        parse_messages(make_messages_df(spark, payloads)).select("payload", "uai"),
        payloads.items(),
    )


def test_nested_values_are_read_as_json_strings(spark):
    texts = [
        '{"uai":[1,2.5,"3"],"secteur":{"a":1,"b":{"c":[{"d":2}]}},"code_insee":7.50}'
    ]
    parsed_df = parse_messages(make_messages_df(spark, texts)).select(
        "uai", "secteur", "code_insee"
    )
    assert_same_rows(
        parsed_df, [('[1,2.5,"3"]', '{"a":1,"b":{"c":[{"d":2}]}}', "7.50")]
    )


def test_filter_on_parsed_fields_does_not_reparse_json(spark):
    parsed_df = parse_messages(make_messages_df(spark, [VALID_JSON])).dropna()
    assert (
        parsed_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


@pytest.mark.parametrize("depth", [1, 9, 100])
def test_deeply_nested_extra_field_is_ignored_in_any_position(spark, depth):
    extra_field = '"extra":' + '{"a":[' * depth + "1.50" + "]}" * depth
    fields = '"uai":1.50,"ips":12345678.5,"effectifs":1e2'
    parsed_df = parse_messages(
        make_messages_df(
            spark, [f"{{{extra_field},{fields}}}", f"{{{fields},{extra_field}}}"]
        )
    )
    assert_same_rows(
        parsed_df.select("uai", "ips_indice", "effectifs"),
        [("1.50", 12345678.5, None)] * 2,
    )


def test_nested_numbers_preserve_source_text(spark):
    texts = ['{"uai":{"a": 1.50, "b":[1e2,"1.50"]}}', '{"uai":[0.10]}']
    parsed_df = parse_messages(make_messages_df(spark, texts)).select("uai")
    assert_same_rows(parsed_df, [('{"a":1.50,"b":[1e2,"1.50"]}',), ("[0.10]",)])
