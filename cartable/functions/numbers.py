"""Numeric parsing of raw strings. Unparseable input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substring, trim, when

from cartable.functions.text import is_full_match

# Nine digits always fit in an int. Sources use either a point or a comma as the decimal separator.
INTEGER = r"-?[0-9]{1,9}"
DECIMAL_PATTERN = rf"{INTEGER}(?:[.,][0-9]+)?"


def parse_integer(text: Column) -> Column:
    """Trim and parse a string as an int, returning null for invalid input such as `n.d.` or `<5`."""
    trimmed = trim(text)
    return when(is_full_match(trimmed, INTEGER), trimmed.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Trim and parse a string like `98.7` or `98,7` as a double, returning null for input such as `NS` or `NaN`."""
    trimmed = trim(text)
    number = replace(trimmed, lit(","), lit(".")).try_cast("double")
    # Adding zero normalises -0.0 to 0.0, so that both are treated as the same value downstream.
    return when(is_full_match(trimmed, DECIMAL_PATTERN), number + 0.0)


def leading_year(text: Column) -> Column:
    """Extract the start year from `2019-2020`, `2019/2020` or `2019`; return null without four leading digits."""
    return when(text.rlike(r"\A[0-9]{4}"), substring(text, 1, 4).try_cast("int"))
