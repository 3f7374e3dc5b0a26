"""Persist the school-year records as bucketed tables, so that multiple reports share one deduplication.

Deduplicating by school and year is the main cost of most reports. Both tables are bucketed on that key,
so joining index to enrolment also avoids a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnotnull

from cartable.plans.records import (
    SCHOOL_YEAR_KEY,
    enrolment_years,
    join_records,
    school_years,
)
from cartable.session import for_each_concurrently, get_shuffle_partitions
from cartable.sources.lakehouse import Lakehouse
from cartable.sources.versions import record_source_version

INDEX_RECORDS_TABLE = "silver_index_records"
ENROLMENT_RECORDS_TABLE = "silver_enrolment_records"

STORED_RECORDS_SETTING = "spark.cartable.storedRecords"


def store_records(
    lakehouse: Lakehouse, index: DataFrame, enrolment: DataFrame, source_version: str
) -> None:
    """Overwrite both tables with deduplicated records, and record the version of the raw tables they came from.

    The bucket count equals the shuffle partition count, so the deduplication shuffle also buckets the records.
    """
    tables = {
        INDEX_RECORDS_TABLE: school_years(index),
        ENROLMENT_RECORDS_TABLE: enrolment_years(enrolment),
    }
    num_buckets = get_shuffle_partitions(lakehouse.spark)

    def write_table(table: str) -> None:
        lakehouse.overwrite_bucketed(table, tables[table], SCHOOL_YEAR_KEY, num_buckets)
        record_source_version(lakehouse, table, source_version)

    for_each_concurrently(lakehouse.spark, tables, write_table)


def get_record_store(spark: SparkSession) -> Lakehouse | None:
    """Return the session's lakehouse if stored records are enabled, otherwise None."""
    return (
        Lakehouse.of_session(spark)
        if spark.conf.get(STORED_RECORDS_SETTING, "false") == "true"
        else None
    )


def record_coverage(lakehouse: Lakehouse) -> DataFrame:
    """Count the stored index records, enrolment records and schools with both, per level and year."""
    has_index = isnotnull("ips_indice")
    has_enrolment = isnotnull("nombre_eleves")
    return (
        join_records(
            lakehouse.read(INDEX_RECORDS_TABLE),
            lakehouse.read(ENROLMENT_RECORDS_TABLE),
            "full_outer",
        )
        .groupBy("niveau", "annee")
        .agg(
            count_if(has_index).alias("index_records"),
            count_if(has_enrolment).alias("enrolment_records"),
            count_if(has_index & has_enrolment).alias("paired_records"),
        )
    )
