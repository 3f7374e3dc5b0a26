"""Shared helpers for the corpus operators: reading tables, splitting words, assigning folds and joining results back.

An operator selects only the columns it needs, so other input columns never collide with its own. Rows are identified
by `row_key`, which combines the id with a hash of the text, so ids may be null or duplicated.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    from_json,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from cartable.operators.joins import estimate_size_bytes
from cartable.sources.scratch import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>"

# A materialised table is broadcast only if it is within both limits.
BROADCAST_ROWS = 500_000
BROADCAST_THRESHOLD_BYTES = 16 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Build a null-safe join key from `doc_id` and a hash of `text`. Keys sort by id, nulls first."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def is_held_out(folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the row to fold 1. Rows with a null id are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(1)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it for each array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def array_literal(values: list, kind: str) -> Column:
    """Encode a long or nested list as a single literal; `lit` would create one expression per element."""
    return from_json(lit(json.dumps(values)), kind)


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Materialise narrow rows for a join: broadcast if small, otherwise shuffled so Spark can split skewed keys."""
    materialised = materialise(rows)
    can_broadcast = (
        estimate_size_bytes(materialised) <= BROADCAST_THRESHOLD_BYTES
        and materialised.count() <= BROADCAST_ROWS
    )
    return broadcast(materialised) if can_broadcast else materialised


def filter_duplicated_values(rows: DataFrame, name: str) -> DataFrame:
    """Keep rows whose value in column `name` is duplicated, using a join in which Spark can split skewed keys."""
    return rows.join(
        materialise(rows.groupBy(name).count().filter("count > 1").select(name)),
        name,
        "left_semi",
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `key`, and its `text` as bytes."""
    return docs.select(row_key().alias("key"), text_bytes().alias("text"))


def join_texts(docs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner-join `select_keyed_texts(docs)` with `metadata`, which must have one narrow row per `key`."""
    return select_keyed_texts(docs).join(prepare_join_side(metadata), "key")


def shuffle_join_texts(
    docs: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join like `join_texts`, for metadata that contains arrays and is therefore always shuffled.

    If there are few enough keys to broadcast them on their own, only the matching texts are shuffled.
    """
    texts = select_keyed_texts(docs)
    metadata = materialise(metadata)
    if metadata.count() > BROADCAST_ROWS:
        return texts.join(metadata, "key", how)
    keys = broadcast(metadata.select("key"))
    matched = texts.join(keys, "key", "left_semi").join(metadata, "key")
    return (
        matched
        if how == "inner"
        else matched.unionByName(texts.join(keys, "key", "left_anti"), True)
    )


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose `key` appears in `keys`, preserving all columns."""
    excluded = prepare_join_side(keys.select("key").distinct())
    return docs.join(excluded, row_key() == excluded["key"], "left_anti")
