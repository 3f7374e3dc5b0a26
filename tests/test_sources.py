"""Test the source readers. All input files, including malformed ones, are synthetic."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cartable.functions.text import BYTE_ORDER_MARK
from cartable.sources.datasets import (
    EFFECTIFS_COLLEGE,
    IPS_COLLEGE,
    IPS_ECOLE,
    IPS_FEED_SCHEMA,
    Dataset,
    Field,
)
from cartable.sources.feeds import parse_kafka_records
from cartable.sources.files import DelimitedFiles, HeaderError, JsonFiles
from cartable.sources.lines import read_lines
from tests.made_up import enrolment_row, index_row, make_message, write_delimited
from tests.support import assert_same_rows

READ_ERRORS = (Py4JJavaError, PySparkException)
REVERSED_DATASET = Dataset("reversed", IPS_ECOLE.fields[::-1])


def values(dataset, rows):
    return [tuple(row.get(name) for name in dataset.columns) for row in rows]


def as_json(row):
    return json.dumps(
        {
            field.header: row[field.name]
            for field in EFFECTIFS_COLLEGE.fields[::-1]
            if field.name in row
        }
    )


def test_delimited_reader_preserves_values(spark, tmp_path):
    names = [' "A"; B\\', "\\", "#1", " padded ", "NULL", "é" * 10_000]
    rows = [
        index_row(nom_etablissement=name, rentree_scolaire=name) for name in names
    ] + [{}, {}]
    path = write_delimited(tmp_path / "a.csv", IPS_COLLEGE, [*rows, index_row(uai="")])
    assert_same_rows(
        DelimitedFiles(path).read(spark, IPS_COLLEGE),
        values(IPS_COLLEGE, [*rows, index_row(uai=None)]),
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_resolves_columns_by_header_and_keeps_extra_columns(
    spark, tmp_path, multi_line
):
    path = tmp_path / "a.csv"
    write_delimited(
        path,
        Dataset("wider", (*REVERSED_DATASET.fields, Field("note", "N.B."))),
        [index_row(note="x")],
    )
    path.write_text(
        BYTE_ORDER_MARK + path.read_text("utf-8").replace("\n", "\r\n"), "utf-8"
    )
    df = DelimitedFiles(str(path), multi_line=multi_line).read(spark, IPS_ECOLE)
    assert df.first().asDict() == {
        name: index_row()[name] for name in IPS_ECOLE.columns
    } | {"N.B.": "x"}


@pytest.mark.parametrize(
    "fields", [IPS_ECOLE.fields[1:], IPS_ECOLE.fields + IPS_ECOLE.fields[:1]]
)
def test_missing_or_duplicate_column_raises_header_error(spark, tmp_path, fields):
    path = write_delimited(tmp_path / "a.csv", Dataset("bad", fields), [index_row()])
    with pytest.raises(HeaderError, match="Rentrée scolaire"):
        DelimitedFiles(path).read(spark, IPS_ECOLE)


def test_inconsistent_column_order_across_files_fails_load(spark, tmp_path):
    write_delimited(tmp_path / "a.csv", IPS_ECOLE, [index_row()])
    write_delimited(tmp_path / "b.csv", REVERSED_DATASET, [index_row()])
    with pytest.raises(READ_ERRORS):
        DelimitedFiles(str(tmp_path)).read(spark, IPS_ECOLE).collect()


def test_embedded_newlines_require_multi_line(spark, tmp_path):
    rows = [index_row(nom_etablissement="two\nlines")]
    path = write_delimited(tmp_path / "a.csv", IPS_ECOLE, rows)
    assert_same_rows(
        DelimitedFiles(path, multi_line=True).read(spark, IPS_ECOLE),
        values(IPS_ECOLE, rows),
    )
    with pytest.raises(READ_ERRORS):
        DelimitedFiles(path).read(spark, IPS_ECOLE).collect()


def test_schema_inference_drops_leading_zeros_from_codes(spark, tmp_path):
    path = write_delimited(tmp_path / "a.csv", IPS_ECOLE, [index_row()])
    row = DelimitedFiles(path, infer_types=True).read(spark, IPS_ECOLE).first()
    assert (row.effectifs, row.ips, row.code_du_departement) == (100, 100.0, 75)


@pytest.mark.parametrize("array_per_file", [False, True])
def test_json_reader_preserves_values(spark, tmp_path, array_per_file):
    rows = [
        enrolment_row(),
        enrolment_row(),
        enrolment_row(patronyme="", commune='"é"\n', eleves_6e=None),
        {},
    ]
    json_records = list(map(as_json, rows))
    text = (
        "[\n" + ",\n".join(json_records) + "]"
        if array_per_file
        else "\n\n".join(json_records)
    )
    (tmp_path / "a.json").write_text(BYTE_ORDER_MARK + text, "utf-8")
    df = JsonFiles(str(tmp_path), array_per_file).read(spark, EFFECTIFS_COLLEGE)
    assert_same_rows(df, values(EFFECTIFS_COLLEGE, rows))


@pytest.mark.parametrize(
    "text, array_per_file",
    [
        ('{"UAI":"a"', False),
        ("{} {}", False),
        ('{"6e":"many"}', False),
        ("[{},{}", True),
        ("{}\n{}", True),
        ("[{}] [{}]", True),
    ],
)
def test_malformed_json_fails_instead_of_dropping_rows(
    spark, tmp_path, text, array_per_file
):
    (tmp_path / "a.json").write_text(text)
    with pytest.raises(READ_ERRORS, match=r"malformed JSON in .*a\.json"):
        JsonFiles(str(tmp_path), array_per_file).read(
            spark, EFFECTIFS_COLLEGE
        ).collect()


def test_line_numbers_are_continuous_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    lines_by_file = {
        "ips/école 1+2%.csv": [
            f"line {number}" * (number % 3) for number in range(2000)
        ],
        "b.csv": ["only"],
    }
    (tmp_path / "new delivery" / "ips").mkdir(parents=True)
    for name, lines in lines_by_file.items():
        (tmp_path / "new delivery" / name).write_text("\n".join(lines) + "\n")
    expected = [
        (name, *numbered_line)
        for name, lines in lines_by_file.items()
        for numbered_line in enumerate(lines, 1)
    ]
    assert_same_rows(read_lines(spark, str(tmp_path / "new delivery")), expected)


def test_kafka_records_are_parsed_into_messages(spark):
    message = make_message(1, hour=3)
    value = json.dumps(
        message, default=lambda timestamp: timestamp.isoformat()
    ).encode()
    kafka_df = spark.createDataFrame([(value,)], "value binary")
    assert parse_kafka_records(kafka_df, IPS_FEED_SCHEMA).first().asDict() == message
