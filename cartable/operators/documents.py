"""Strict JSON parsing."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    map_values,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from cartable.functions.json_text import infer_json_type, mark_strings, unmark_string
from cartable.functions.rows import evaluate_once

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Sentinel keys, generated randomly per process so that input documents cannot spoof them.
OPENING = uuid.uuid4().hex
CLOSING = uuid.uuid4().hex


def with_parsed_json(df: DataFrame, text: Column, schema: DataType) -> DataFrame:
    """Parse `text` with `schema` into `document`, which is null unless the text is exactly one valid JSON value.

    `from_json` stops after the first value, so it accepts `{"a": 1} oops`. The text is therefore parsed inside
    the envelope `{"sealed": {OPENING: [text], CLOSING: []}}`. The input has been fully consumed only if the parser
    reaches the closing sentinel with exactly one value before it.
    """
    envelope = concat(
        lit(f'{{"sealed":{{"{OPENING}":['), text, lit(f'],"{CLOSING}":[]}}}}')
    )
    envelope_schema = (
        StructType()
        .add("sealed", MapType(StringType(), ArrayType(schema)))
        .add("corrupt", "string")
    )
    parsed_df = df.withColumn(
        "_envelope", evaluate_once(from_json(envelope, envelope_schema, STRICT_JSON))
    )
    values = get(map_values("_envelope.sealed"), 0)
    has_sentinels = map_keys("_envelope.sealed") == lit([OPENING, CLOSING])
    is_valid = isnull("_envelope.corrupt") & has_sentinels & (size(values) == 1)
    return parsed_df.withColumn(
        "document", evaluate_once(when(is_valid, get(values, 0)))
    ).drop("_envelope")


def explode_top_level_fields(df: DataFrame, text: Column) -> DataFrame:
    """Explode each valid JSON object into one row per top-level field, with `field_name` and `json_type`.

    If an object has duplicate keys, the last occurrence is kept.
    """
    parsed_df = with_parsed_json(
        df, mark_strings(text), MapType(StringType(), StringType())
    )
    keys = map_keys("document")
    fields_df = parsed_df.withColumn(
        "_repeats", size(array_distinct(keys)) < size(keys)
    ).select("*", posexplode("document").alias("_place", "_name", "_value"))
    later_keys = F.slice(keys, col("_place") + 2, size(keys))
    is_overridden = col("_repeats") & array_contains(later_keys, col("_name"))
    return fields_df.filter(~is_overridden).select(
        *df.columns,
        unmark_string(col("_name")).alias("field_name"),
        infer_json_type(col("_value")).alias("json_type"),
    )
