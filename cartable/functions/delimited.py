"""Strict parsing of `;`-delimited lines.

Spark's CSV reader repairs malformed quoting and applies one column order to every file. A delivery must be
validated line by line against each file's own header, so its lines are split here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from cartable.functions.text import is_full_match

# A field is either enclosed in double quotes, with inner quotes escaped by doubling, or contains no quotes.
# The quantifiers are possessive, so that matching stays linear on very long lines.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^";]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(";")), lit(f"({FIELD_PATTERN});"), 1
    )
    return when(~line.contains('"'), split(line, ";")).when(
        is_full_match(line, f"{FIELD_PATTERN}(?:;{FIELD_PATTERN})*+"),
        transform(quoted_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
