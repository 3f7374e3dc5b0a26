"""Multi-column, generator and window expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, Window
from pyspark.sql.functions import array, col, explode, inline, lead, lit, struct, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that it is evaluated once per row.

    Predicate pushdown inlines a derived column's expression at every reference in a filter, which is too
    expensive for parsing. Filters on a generator's output are not pushed down.
    """
    return explode(array(value))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that emits one row per record. Each record maps column names to expressions or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def previous_year_value(value: str | Column, partition_by: Sequence[str]) -> Column:
    """Return `value` for the previous `annee` in the window partition, or null if that year is missing.

    The input must have one row per partition key and year, so partition size is bounded by the number of years.
    """
    return _adjacent_year_value(-1, value, partition_by)


def next_year_value(value: str | Column, partition_by: Sequence[str]) -> Column:
    """Like `previous_year_value`, but for the following year."""
    return _adjacent_year_value(1, value, partition_by)


def _adjacent_year_value(
    offset: int, value: str | Column, partition_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy("annee")
    is_adjacent = (
        lead("annee", offset).over(window) == col("annee").cast("long") + offset
    )
    return when(is_adjacent, lead(value, offset).over(window))
