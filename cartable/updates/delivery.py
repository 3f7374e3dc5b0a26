"""Line-by-line validation and loading of delivered index files.

The input has one row per line: `file_name`, `line_no` and `line_text`. Column order varies by file, so each
header is parsed into a small layout row that is joined to the file's lines. Whole files are never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cartable.functions.delimited import split_fields
from cartable.functions.numbers import INTEGER
from cartable.functions.rows import evaluate_once
from cartable.functions.text import is_full_match, strip_byte_order_mark
from cartable.operators.conform import project_as
from cartable.operators.joins import is_broadcastable, lookup_join, count_rows_per_key
from cartable.plans.standardise import COLLEGE, ECOLE, SOURCE_NAMES, standardise
from cartable.sources.datasets import IPS_ECOLE, MISSPELLED_NAME_FIELD
from cartable.sources.lakehouse import Lakehouse
from cartable.sources.lines import read_lines
from cartable.sources.scratch import materialise

LINES_TABLE = "bronze_delivery_lines"
LOADED_TABLE = "bronze_ips_delivery"
QUARANTINE_TABLE = "quarantine_delivery_lines"

COLLEGE_FILE_PREFIX = "ips/college"
NAME_HEADER = "Nom de l'établissement"


def store_delivery_lines(lakehouse: Lakehouse, folder: str) -> DataFrame:
    """Overwrite the delivery lines table with the contents of the files under `folder`."""
    return lakehouse.publish(LINES_TABLE, read_lines(lakehouse.spark, folder))


def check_headers(lines: DataFrame) -> DataFrame:
    """Return each file's missing, duplicate and extra column counts, acceptance status and body line count."""
    line_counts = lines.groupBy("file_name").agg(
        count_if(col("line_no") != 1).alias("body_lines")
    )
    files = _with_header_layout(
        line_counts.join(_header_lines(lines), "file_name", "left")
    )
    required_headers = lit(IPS_ECOLE.headers)
    duplicate_headers = F.filter(
        required_headers,
        lambda header: size(F.filter("names", lambda name: name == header)) > 1,
    )
    return files.select(
        "file_name",
        size("names").alias("field_count"),
        size(array_except(required_headers, "names")).alias("missing_count"),
        size(duplicate_headers).alias("repeated_count"),
        size(F.filter("names", lambda name: ~name.isin(IPS_ECOLE.headers))).alias(
            "extra_count"
        ),
        "accepted",
        "body_lines",
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse the valid lines of accepted files into raw index rows with file name, line number and level."""
    level = when(col("file_name").startswith(COLLEGE_FILE_PREFIX), COLLEGE).otherwise(
        ECOLE
    )
    value_columns = (
        nullif(get("fields", get("places", i) - 1), lit("")).alias(name)
        for i, name in enumerate(IPS_ECOLE.columns)
    )
    return (
        _validate_lines(lines)
        .filter(isnull("reason"))
        .select("file_name", "line_no", level.alias("niveau"), *value_columns)
    )


def load_delivery(lakehouse: Lakehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the bronze delivery table with the valid rows, and return the stored table."""
    return lakehouse.publish(LOADED_TABLE, parse_valid_lines(lines))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return each non-empty body line that fails validation, unchanged, with its first rejection reason."""
    return (
        _validate_lines(lines)
        .filter(isnotnull("reason"))
        .select("file_name", "line_no", "line_text", "reason")
    )


def quarantine_delivery(lakehouse: Lakehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the rejected lines, and return the stored table."""
    return lakehouse.publish(QUARANTINE_TABLE, get_rejected_lines(lines))


def standardise_delivery(loaded: DataFrame) -> DataFrame:
    """Convert loaded rows to the standard, typed index schema."""
    return standardise(project_as(loaded, {"niveau": "niveau", **SOURCE_NAMES}))


def count_resent_rows(
    loaded: DataFrame, receipts: DataFrame | None = None
) -> DataFrame:
    """Count each file's total rows, first-seen records and resent duplicates.

    Files are ordered by earliest receipt time (nulls last), then by name.
    """
    if receipts is None:
        timestamped = loaded.withColumn("received_at", lit(None).cast("timestamp_ntz"))
    else:
        first_receipts = receipts.groupBy("file_name").agg(
            F.min("received_at").alias("received_at")
        )
        timestamped = lookup_join(loaded, first_receipts, ["file_name"], "left")
    earliest_file = F.min(struct(isnull("received_at"), "received_at", "file_name"))[
        "file_name"
    ]
    first_occurrences = timestamped.groupBy(*IPS_ECOLE.columns, "niveau").agg(
        earliest_file.alias("file_name")
    )
    counts_by_file = count_rows_per_key(loaded, first_occurrences, ["file_name"]).toDF(
        "file_name", "row_count", "new_rows"
    )
    new_rows = col("new_rows")
    return counts_by_file.withColumns(
        {"resent_rows": col("row_count") - new_rows, "is_resend": new_rows == 0}
    )


def infer_types(loaded: DataFrame) -> DataFrame:
    """Count integer, decimal and text values per file and column, and infer a type that fits them all.

    `zero_led_values` counts codes that would lose their leading zeros if the column were cast to a number.
    """
    value = col("value")
    value_type = (
        when(~is_full_match(value, r"-?[0-9]+(?:[.][0-9]+)?"), "text")
        .when(is_full_match(value, INTEGER), "int")
        .when(value.isNotNull(), "decimal")
    )
    unpivoted = loaded.unpivot(
        "file_name", IPS_ECOLE.columns, "column_name", "value"
    ).withColumn("kind", value_type)
    type_counts = unpivoted.groupBy("file_name", "column_name").agg(
        *(
            count_if(col("kind") == name).alias(f"{name}_values")
            for name in ("int", "decimal", "text")
        ),
        count_if((col("kind") == "int") & value.startswith("0") & (value != "0")).alias(
            "zero_led_values"
        ),
    )
    inferred_type = (
        when(col("text_values") > 0, "string")
        .when(col("decimal_values") > 0, "double")
        .when(col("int_values") > 0, "int")
        .otherwise("string")
    )
    return type_counts.withColumn("inferred_type", inferred_type)


def _header_lines(lines: DataFrame) -> DataFrame:
    text = strip_byte_order_mark(col("line_text"))
    return lines.filter(col("line_no") == 1).select(
        "file_name", text.alias("header_text")
    )


def _with_header_layout(files: DataFrame) -> DataFrame:
    """Add `header` (raw fields), `names` (corrected), `places` (1-based required column positions) and `accepted`."""

    def fix_spelling(name: Column) -> Column:
        return when(name == MISSPELLED_NAME_FIELD.header, NAME_HEADER).otherwise(name)

    fields = coalesce(split_fields(nullif("header_text", lit(""))), array())
    required_found = sort_array(
        F.filter("names", lambda name: name.isin(IPS_ECOLE.headers))
    )
    positions = array(
        *(array_position("names", header).cast("int") for header in IPS_ECOLE.headers)
    )
    return (
        files.withColumn("header", fields)
        .withColumn("names", transform("header", fix_spelling))
        .withColumns(
            {
                "places": positions,
                "accepted": required_found == lit(sorted(IPS_ECOLE.headers)),
            }
        )
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Return non-empty body lines with their parsed `fields`, file layout and rejection `reason` (null if valid)."""
    layouts = _with_header_layout(_header_lines(lines)).select(
        "file_name", "header", "places", "accepted"
    )
    if not is_broadcastable(layouts):
        # Materialise for accurate size statistics. Unless there are very many files, a broadcast join then avoids a shuffle.
        layouts = materialise(layouts)
    body_lines = lines.filter((col("line_no") != 1) & (col("line_text") != ""))
    reason = (
        when(~col("accepted").eqNullSafe(True), "file_refused")
        .when(isnull("fields"), "bad_quoting")
        .when(size("fields") < size("header"), "too_few_fields")
        .when(size("fields") > size("header"), "too_many_fields")
        .when(col("fields") == col("header"), "repeated_header")
    )
    with_layout = lookup_join(body_lines, layouts, ["file_name"], "left")
    return with_layout.withColumn(
        "fields", evaluate_once(split_fields(col("line_text")))
    ).withColumn("reason", reason)
