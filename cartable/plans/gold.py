"""Gold layer: two marts, the enriched table, four dimensions and the fact table.

The marts accept silver either as individual rows or pre-aggregated with a `copies` count.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from cartable.functions.aggregates import weighted_mean, weighted_sum
from cartable.functions.labels import social_band
from cartable.operators.conform import union_tagged
from cartable.operators.copies import COPIES_COLUMN, as_counted, count_copies
from cartable.operators.profiling import profile_rows
from cartable.operators.star import Dimension, IntegrityError, star_join
from cartable.plans.silver import SILVER_TABLE, read_silver
from cartable.session import for_each_concurrently
from cartable.sources.lakehouse import Lakehouse

DIM_ECOLE = Dimension(
    "ecole", ("nom_etablissement", "academie", "departement", "secteur")
)
DIM_IPS = Dimension("ips", ("ips_indice", "categorie_ips"))
DIM_GEO = Dimension("geo", ("code_insee", "nom_commune", "code_departement"))
DIM_DATE = Dimension("date", ("rentree_scolaire",))
DIMENSIONS = (DIM_ECOLE, DIM_IPS, DIM_GEO, DIM_DATE)

INDEX_MART_TABLE = "gold_ips_by_academie"
PUPIL_MART_TABLE = "gold_effectifs_by_region"
ENRICHED_TABLE = "gold_enriched_schools"
FACT_TABLE = "gold_fait_effectifs"

FACT_COLUMNS = (
    "effectifs",
    "academie",
    "departement",
    "nom_etablissement",
    "ips_indice",
    "categorie_ips",
)
FLAT_VIEW_COLUMNS = (
    "rentree_scolaire",
    "code_insee",
    "code_departement",
    "nom_commune",
    *DIM_IPS.columns,
    *DIM_ECOLE.columns,
    "uai",
    "effectifs",
)


def ips_by_academie(silver: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum index per académie. `nombre_ecoles` counts rows, not schools."""
    return (
        as_counted(silver)
        .groupBy("academie")
        .agg(
            weighted_mean("ips_indice", COPIES_COLUMN).alias("ips_moyenne"),
            F.min("ips_indice").alias("ips_min"),
            F.max("ips_indice").alias("ips_max"),
            F.sum(COPIES_COLUMN).alias("nombre_ecoles"),
        )
    )


def effectifs_by_region(silver: DataFrame) -> DataFrame:
    """Sum pupil counts per académie. Here `nombre_ecoles` counts distinct school names."""
    return (
        as_counted(silver)
        .groupBy("academie")
        .agg(
            weighted_sum("effectifs", COPIES_COLUMN).alias("total_eleves"),
            count_distinct("nom_etablissement").alias("nombre_ecoles"),
        )
    )


def enrich(silver: DataFrame) -> DataFrame:
    """Add `categorie_ips`, the social band."""
    return silver.withColumn("categorie_ips", social_band())


def dimension_rows(dimension: Dimension, silver: DataFrame) -> DataFrame:
    """Build a dimension table from silver."""
    return dimension.members(enrich(silver))


def fact_rows(silver: DataFrame) -> DataFrame:
    """Select the pupil count, school, location and index of every silver row, without aggregating."""
    return enrich(silver).select(*FACT_COLUMNS)


def dimension_table(dimension: Dimension) -> str:
    """Return the table name for a dimension."""
    return f"gold_dim_{dimension.name}"


DIMENSION_TABLES = tuple(map(dimension_table, DIMENSIONS))

# Maps each gold table to the transformation that builds it from silver.
GOLD_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    INDEX_MART_TABLE: ips_by_academie,
    PUPIL_MART_TABLE: effectifs_by_region,
    ENRICHED_TABLE: enrich,
    **{
        dimension_table(dimension): partial(dimension_rows, dimension)
        for dimension in DIMENSIONS
    },
    FACT_TABLE: fact_rows,
}


def publish_tables(
    lakehouse: Lakehouse, silver: DataFrame, tables: Collection[str]
) -> None:
    """Overwrite the given gold tables concurrently."""
    for_each_concurrently(
        lakehouse.spark,
        tables,
        lambda table: lakehouse.overwrite(table, GOLD_TABLES[table](silver)),
    )


def publish_gold(lakehouse: Lakehouse) -> None:
    """Overwrite the eight gold tables from the silver table, then check referential integrity."""
    publish_tables(lakehouse, read_silver(lakehouse), GOLD_TABLES)
    check_star_integrity(lakehouse)


def check_star_integrity(lakehouse: Lakehouse) -> None:
    """Raise `IntegrityError` if joining a stored dimension would drop or duplicate rows of the enriched table.

    Each dimension is joined to row counts pre-aggregated by its join key, to avoid shuffling the full rows.
    """
    enriched = lakehouse.read(ENRICHED_TABLE)

    def get_matched_counts(dimension: DataFrame) -> DataFrame:
        key_counts = count_copies(
            enriched.select(
                *(name for name in dimension.columns if name in enriched.columns)
            )
        )
        # Both sides are about the size of the dimension, so a broadcast join would save little.
        return star_join(key_counts, [dimension.hint("merge")]).select(COPIES_COLUMN)

    matches = union_tagged(
        {
            table: get_matched_counts(lakehouse.read(table))
            for table in DIMENSION_TABLES
        },
        "dimension",
    )
    joined_counts = dict(matches.groupBy("dimension").sum(COPIES_COLUMN).collect())
    expected_count = enriched.count()
    for table in DIMENSION_TABLES:
        if (joined_count := joined_counts.get(table, 0)) != expected_count:
            raise IntegrityError(
                f"the join to {table} returns {joined_count} rows for {expected_count} rows of {ENRICHED_TABLE}"
            )


def read_published(lakehouse: Lakehouse, table: str) -> DataFrame:
    """Read a table from any layer, excluding the partition columns if it is the silver table."""
    return read_silver(lakehouse) if table == SILVER_TABLE else lakehouse.read(table)


def profile_tables(lakehouse: Lakehouse, tables: Iterable[str]) -> DataFrame:
    """Return the row count, distinct row count and pupil total of each table. String columns are not summed."""

    def profile_table(df: DataFrame) -> DataFrame:
        measures = (
            name
            for name, dtype in df.dtypes
            if name in ("effectifs", "total_eleves") and dtype != "string"
        )
        return profile_rows(df, next(measures, None)).withColumnRenamed(
            "total", "pupils"
        )

    return union_tagged(
        {table: profile_table(read_published(lakehouse, table)) for table in tables},
        "table_name",
    )
