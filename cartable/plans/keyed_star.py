"""Star schema with an aggregated fact table that references all four dimensions by integer surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartable.functions.aggregates import weighted_sum
from cartable.operators.copies import COPIES_COLUMN, as_counted
from cartable.operators.star import Dimension, check_foreign_keys, star_join
from cartable.plans.gold import DIMENSIONS
from cartable.session import for_each_concurrently
from cartable.sources.lakehouse import Lakehouse
from cartable.sources.scratch import materialise

FACT_TABLE = "gold_keyed_fait_effectifs"
DIMENSION_TABLES = {
    f"gold_keyed_dim_{dimension.name}": dimension for dimension in DIMENSIONS
}

KEYS = tuple(dimension.key for dimension in DIMENSIONS)
ATTRIBUTES = tuple(name for dimension in DIMENSIONS for name in dimension.columns)
MEASURES = ("total_eleves", "source_rows")


def publish_keyed_star(lakehouse: Lakehouse, enriched: DataFrame) -> None:
    """Overwrite the dimension and fact tables, then check that every foreign key matches one dimension row.

    Foreign keys are looked up in the stored dimensions, so a task retry cannot change them.
    """
    totals = (
        weighted_sum("effectifs", COPIES_COLUMN).alias("total_eleves"),
        F.sum(COPIES_COLUMN).alias("source_rows"),
    )
    aggregated = materialise(as_counted(enriched).groupBy(*ATTRIBUTES).agg(*totals))
    for_each_concurrently(
        lakehouse.spark,
        DIMENSION_TABLES,
        lambda table: lakehouse.overwrite(
            table, DIMENSION_TABLES[table].keyed_members(aggregated)
        ),
    )
    dimensions = _read_dimensions(lakehouse)
    fact = star_join(aggregated, dimensions.values()).select(*KEYS, *MEASURES)
    check_foreign_keys(lakehouse.publish(FACT_TABLE, fact), dimensions)


def read_keyed_star(lakehouse: Lakehouse) -> DataFrame:
    """Read the fact table joined to its dimension attributes."""
    joined = star_join(lakehouse.read(FACT_TABLE), _read_dimensions(lakehouse).values())
    return joined.select(*KEYS, *ATTRIBUTES, *MEASURES)


def _read_dimensions(lakehouse: Lakehouse) -> dict[Dimension, DataFrame]:
    return {
        dimension: lakehouse.read(table)
        for table, dimension in DIMENSION_TABLES.items()
    }
