"""Apply deliveries that replace entire school years."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull, struct, when

from cartable.functions.text import concat_matching_names
from cartable.operators.copies import count_copies
from cartable.plans.gold import (
    GOLD_TABLES,
    INDEX_MART_TABLE,
    ips_by_academie,
    publish_tables,
)
from cartable.plans.records import (
    OUTPUT_KEY_COLUMNS,
    SCHOOL_YEAR_KEY,
    is_usable_record,
    school_years,
    with_year,
)
from cartable.plans.silver import (
    SILVER_PARTITIONS,
    SILVER_TABLE,
    rebalance_by_level_and_year,
    prepare_counts_for_join,
    read_silver,
    silver_rows,
)
from cartable.sources.lakehouse import Lakehouse
from cartable.sources.scratch import materialise
from cartable.sources.versions import (
    matches_source_version,
    record_source_version,
    compute_version,
)
from cartable.updates.delivery import (
    standardise_delivery,
    load_delivery,
    quarantine_delivery,
)

HISTOGRAM_TABLE = "state_index_histogram_by_year"


def apply_delivery(
    lakehouse: Lakehouse,
    lines: DataFrame,
    enrolment: DataFrame,
    extra_tables: Collection[str] = (),
) -> None:
    """Apply a delivery to the lakehouse: bronze and quarantine, then silver, then gold.

    Only the delivered level and year partitions are overwritten in silver. Every gold table that exists or is
    listed in `extra_tables` is then refreshed to match. The operation is idempotent, so rerun it to recover from
    a failure.
    """
    existing_silver = lakehouse.read(SILVER_TABLE)
    gold_tables = [
        table
        for table in GOLD_TABLES
        if table in extra_tables or lakehouse.exists(table)
    ]
    if INDEX_MART_TABLE in gold_tables and not matches_source_version(
        lakehouse, HISTOGRAM_TABLE, compute_version(existing_silver)
    ):
        lakehouse.overwrite(
            HISTOGRAM_TABLE, _build_histograms(existing_silver), SILVER_PARTITIONS
        )

    quarantine_delivery(lakehouse, lines)
    delivered = standardise_delivery(load_delivery(lakehouse, lines))
    new_silver = materialise(
        silver_rows(delivered, prepare_counts_for_join(delivered, enrolment))
    )
    lakehouse.replace_partitions(
        SILVER_TABLE, rebalance_by_level_and_year(new_silver), SILVER_PARTITIONS
    )

    if INDEX_MART_TABLE in gold_tables:
        _refresh_index_mart(lakehouse, new_silver)
    publish_tables(
        lakehouse,
        read_silver(lakehouse),
        [table for table in gold_tables if table != INDEX_MART_TABLE],
    )


def diff_delivery(index: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the school records that a delivery would add, remove or update within its levels and years."""
    # Safe to broadcast: bounded by two levels times the number of four-digit years, regardless of delivery size.
    delivered_partitions = broadcast(
        with_year(delivered)
        .filter(is_usable_record())
        .select("niveau", "annee")
        .distinct()
    )
    old = school_years(
        with_year(index).join(delivered_partitions, ["niveau", "annee"], "left_semi")
    )
    value_columns = sorted(set(old.columns) - set(SCHOOL_YEAR_KEY))
    old, new = (
        records.select(*SCHOOL_YEAR_KEY, struct(*value_columns).alias(side))
        for side, records in (("old", old), ("new", school_years(delivered)))
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed_columns = concat_matching_names(
        {name: col("old")[name] != col("new")[name] for name in value_columns}
    )
    diff = old.join(new, list(SCHOOL_YEAR_KEY), "full_outer").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return diff.select(
        *OUTPUT_KEY_COLUMNS,
        change_type.alias("change_type"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
        col("old.effectifs").alias("old_effectifs"),
        col("new.effectifs").alias("new_effectifs"),
        col("old.ips_indice").alias("old_ips"),
        col("new.ips_indice").alias("new_ips"),
    )


def _refresh_index_mart(lakehouse: Lakehouse, delivered: DataFrame) -> None:
    """Overwrite the histograms for the delivered levels and years, then rebuild the mart from all histograms."""
    lakehouse.replace_partitions(
        HISTOGRAM_TABLE, _build_histograms(delivered), SILVER_PARTITIONS
    )
    record_source_version(
        lakehouse, HISTOGRAM_TABLE, compute_version(lakehouse.read(SILVER_TABLE))
    )
    lakehouse.overwrite(
        INDEX_MART_TABLE, ips_by_academie(lakehouse.read(HISTOGRAM_TABLE))
    )


def _build_histograms(silver: DataFrame) -> DataFrame:
    """Count silver rows per level, year, académie and index value."""
    return rebalance_by_level_and_year(
        count_copies(
            silver.select("niveau", "rentree_scolaire", "academie", "ips_indice")
        )
    )
