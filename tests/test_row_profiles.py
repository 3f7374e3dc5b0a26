"""Test exact distinct row counts on large tables without a full shuffle."""

import re

import pytest
from pyspark.sql.functions import col, lit, repeat, sha2

from cartable.operators import profiling
from cartable.operators.profiling import profile_rows
from tests.support import assert_same_rows

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": -1}
UNITS = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20}


@pytest.mark.parametrize("hash_bits, words", [(40, 1 << 19), (40, 1), (1, 1)])
def test_distinct_count_is_exact_despite_hash_collisions(
    spark, configure, monkeypatch, hash_bits, words
):
    configure(NO_BROADCAST_SETTINGS)
    monkeypatch.setattr(profiling, "HASH_BITS", hash_bits)
    monkeypatch.setattr(profiling, "BITMAP_WORDS", words)
    unique_rows = [
        ("a", None, 1.0),
        (None, "a", 1.0),
        ("a", "", 1.0),
        ("A", "", 1.0),
        ("a ", "", 1.0),
    ]
    unique_rows += [(str(n), "", 1.0) for n in range(200)]
    duplicate_rows = [(None, None, None), ("b", "", float("nan"))] * 2 + [
        ("b", "", 0.0),
        ("b", "", -0.0),
    ]
    df = spark.createDataFrame(
        unique_rows + duplicate_rows, "`a.b` string, total string, value double"
    ).withColumn("n", lit(2))
    assert_same_rows(profile_rows(df, "n"), [(211, 208, 422)])
    assert_same_rows(profile_rows(df.filter("value = 7"), "n"), [(0, 0, None)])


def test_unique_rows_are_not_shuffled_in_full(spark, configure, capsys):
    configure(NO_BROADCAST_SETTINGS)
    text_col = repeat(sha2((col("id") % 9_900).cast("string"), 256), 8)
    profile_df = profile_rows(
        spark.range(0, 10_000, numPartitions=4).select(text_col.alias("text"))
    )
    assert_same_rows(profile_df, [(10_000, 9_900, None)])
    profile_df.explain("formatted")
    shuffle_sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+)", capsys.readouterr().out
    )
    assert (
        0
        < sum(float(size) * UNITS[unit] for size, unit in shuffle_sizes)
        < 10_000 * 512 / 10
    )
