"""Arithmetic on UTC `timestamp_ntz` values. Results are independent of the session time zone."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit


def timestamp_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal with no time zone conversion."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the timestamp's tumbling window index since the Unix epoch. `duration` is rounded up to whole seconds."""
    seconds = max(1, math.ceil(duration.total_seconds()))
    return floor(
        seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp) / seconds
    ).cast("long")
