"""Column expressions for categorising schools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Social band labels in ascending order, and the index thresholds at which the next band starts.
SOCIAL_BANDS = ("Faible", "Moyen", "Élevé")
SOCIAL_BAND_THRESHOLDS = (80, 120)

# Priority education statuses, as they appear in the enrolment sources.
PRIORITY_STATUSES = ("REP", "REP+")
NO_PRIORITY_STATUS = "HORS EP"


def assign_band(
    value: Column, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first threshold above `value`, or the last label if there is none or `value` is null."""
    if len(labels) != len(thresholds) + 1 or list(thresholds) != sorted(
        set(thresholds)
    ):
        raise ValueError("band needs rising cuts and one label more than cuts")
    cases = (
        when(value < threshold, label) for threshold, label in zip(thresholds, labels)
    )
    return coalesce(*cases, lit(labels[-1]))


def social_band(index_column: str = "ips_indice") -> Column:
    """Return the social band for a social position index."""
    return assign_band(col(index_column), SOCIAL_BAND_THRESHOLDS, SOCIAL_BANDS)


def is_public(sector_column: str = "secteur") -> Column:
    """Return whether the sector starts with `public`, ignoring case."""
    return col(sector_column).rlike(r"(?i)\Apublic")


def is_private(sector_column: str = "secteur") -> Column:
    """Whether the sector starts with `priv`, in any case: `PRIVE` as well as `privé sous contrat`."""
    return col(sector_column).rlike(r"(?i)\Apriv")


def has_priority(status_column: str = "education_prioritaire") -> Column:
    """Return whether the school belongs to a priority education network."""
    return col(status_column).isin(*PRIORITY_STATUSES)


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)
