"""JSON text preprocessing that preserves the number formatting and value types Spark's JSON parser would lose.

Neither rewrite changes whether the JSON is well formed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, substr, when

# String contents and numbers in the JSON grammar (RFC 8259).
STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Numbers that round-trip through the parser unchanged: few digits, no exponent and no redundant zeros.
PLAIN_NUMBER_PATTERN = r"(?:0|-?[1-9][0-9]{0,5})(?:\.[0-9][1-9]?)?"

STRING_MARKER = "s"

# Randomly generated per process so that it cannot collide with document content.
NUMBER_MARKER = f"n{uuid.uuid4().hex}"


def mark_numbers(document: Column) -> Column:
    """Preserve numeric literals at any depth, so `1.50` and `1e2` are not parsed as `1.5` and `100.0`.

    Numbers are rewritten as marked strings, but only in the rare documents where one might not round-trip.
    """
    value_end_pattern = r"\s*+[,}\]]"
    needs_markers = document.rlike(
        rf"[:,\[]\s*+(?=[-0-9])(?!{PLAIN_NUMBER_PATTERN}{value_end_pattern})"
    )
    next_number_pattern = rf'\G((?:[^"0-9-]++|"{STRING_BODY_PATTERN}")*+)({NUMBER_PATTERN})(?={value_end_pattern})'
    return when(
        needs_markers,
        regexp_replace(document, next_number_pattern, f'$1"{NUMBER_MARKER}$2"'),
    ).otherwise(document)


def unmark_numbers(value: Column) -> Column:
    """Restore the numeric literals in a value extracted as a string from the output of `mark_numbers`."""
    unmarked = regexp_replace(
        value, f'"{NUMBER_MARKER}([^"]*+)"|^{NUMBER_MARKER}', "$1"
    )
    return when(value.contains(NUMBER_MARKER), unmarked).otherwise(value)


def mark_strings(document: Column) -> Column:
    """Prefix every string and field name with a marker, so that `"12"` and `12` differ when extracted as strings."""
    return regexp_replace(
        document, rf'\G([^"]*+")({STRING_BODY_PATTERN}")', f"$1{STRING_MARKER}$2"
    )


def unmark_string(marked: Column) -> Column:
    """Strip the marker that `mark_strings` added to a string or field name."""
    return substr(marked, lit(len(STRING_MARKER) + 1))


def infer_json_type(marked: Column) -> Column:
    """Infer the JSON type of a value extracted as a string from the output of `mark_strings`."""
    return (
        when(marked.isNull(), "null")
        .when(marked.startswith(STRING_MARKER), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )
