"""Jobs that validate and apply the delivery (`delivery_lines`) and the stored feed (`ips_feed`) in `data_dir`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cartable.operators.conform import union_tagged
from cartable.plans import gold
from cartable.plans.data import SchoolData
from cartable.plans.silver import SILVER_TABLE
from cartable.plans.standardise import RECORD_COLUMNS
from cartable.sources.keyed_table import choose_bucket_count, get_stored_bucket_count
from cartable.sources.lakehouse import Lakehouse
from cartable.sources.scratch import materialise
from cartable.sources.versions import matches_source_version, record_source_version
from cartable.updates import delivery, feed, reissue

logger = logging.getLogger(__name__)

MERGED_RECORDS_TABLE = "silver_school_years"


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of every delivered file before loading.

    A file is accepted if its header contains each of the eleven index columns exactly once, in any order. Extra
    columns are counted but do not cause rejection.
    """
    return delivery.check_headers(
        SchoolData.from_folder(spark, data_dir).table("delivery_lines")
    )


def csv_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery's valid lines into one bronze table, regardless of each file's column order.

    Every row keeps its file name and line number. Invalid files or lines never fail the load; see `csv_quarantine`.
    """
    lines = SchoolData.from_folder(spark, data_dir).table("delivery_lines")
    return delivery.load_delivery(Lakehouse.of_session(spark), lines)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid delivery lines unchanged, with a rejection reason to report to the sender.

    Possible reasons are a rejected file, bad quoting, too few or too many fields, or a repeated header.
    """
    lines = SchoolData.from_folder(spark, data_dir).table("delivery_lines")
    return delivery.quarantine_delivery(Lakehouse.of_session(spark), lines)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each delivered file from all of its valid rows.

    The counts show where a single `NS` forces a numeric column to string, and where a numeric cast would strip
    leading zeros from a code.
    """
    lines = SchoolData.from_folder(spark, data_dir).table("delivery_lines")
    return delivery.infer_types(delivery.parse_valid_lines(lines))


def delivery_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery and count, per file, the rows that duplicate an earlier file or line.

    Silver does not deduplicate delivered records, so remove any file resent under another name before applying
    the delivery. Files are ordered by `delivery_receipts` if available, otherwise by name.
    """
    receipts = SchoolData.from_folder(spark, data_dir).optional_table(
        "delivery_receipts"
    )
    return delivery.count_resent_rows(csv_delivery_load(spark, data_dir), receipts)


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the school records that the delivery would add, remove or update, without applying it.

    Only the levels and years present in the delivery are compared. Each update lists the changed columns.
    """
    data = SchoolData.from_folder(spark, data_dir)
    delivered = delivery.standardise_delivery(
        delivery.parse_valid_lines(data.table("delivery_lines"))
    )
    return reissue.diff_delivery(data.index, materialise(delivered))


def silver_replace_years(
    spark: SparkSession, data_dir: str, *, afresh: bool = False
) -> DataFrame:
    """Apply the delivery to `final_silver` and the existing gold tables, and return silver with its level column.

    Only the delivered level and year partitions are overwritten, and the operation is idempotent. Silver is rebuilt
    first if it is missing, if the yearly source tables have changed since it was built, or if `afresh` is set;
    otherwise deliveries are applied incrementally.
    """
    return (
        _run_delivery(spark, data_dir, afresh)
        .read(SILVER_TABLE)
        .select("niveau", *RECORD_COLUMNS)
    )


def delivery_mart_refresh(
    spark: SparkSession, data_dir: str, *, afresh: bool = False
) -> DataFrame:
    """Apply the delivery as in `silver_replace_years`, and return the académie mart, creating it if needed.

    The mart is derived from a small histogram per level and year, so refreshing it does not scan the other years in
    silver. The histograms are rebuilt whenever they are out of sync with silver.
    """
    return _run_delivery(spark, data_dir, afresh, gold.INDEX_MART_TABLE).read(
        gold.INDEX_MART_TABLE
    )


def lakehouse_apply_delivery(
    spark: SparkSession, data_dir: str, *, afresh: bool = True
) -> DataFrame:
    """Build silver and gold, apply the delivery to all nine tables, and report its effect on each.

    Returns each table's row counts before and after, distinct row count and pupil total. If `afresh` is false, the
    delivery is applied to the existing tables without rebuilding them first.
    """
    data = SchoolData.from_folder(spark, data_dir)
    lakehouse = Lakehouse.of_session(spark)
    tables = [SILVER_TABLE, *gold.GOLD_TABLES]
    if afresh:
        data.store_silver(lakehouse)
        gold.publish_gold(lakehouse)
    row_counts = {
        table: lakehouse.read(table).agg(count("*").alias("rows_before"))
        for table in tables
    }
    counts_before = materialise(union_tagged(row_counts, "table_name"))
    reissue.apply_delivery(lakehouse, data.table("delivery_lines"), data.enrolment)
    gold.check_star_integrity(lakehouse)
    return counts_before.join(gold.profile_tables(lakehouse, tables), "table_name")


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's JSON records with an explicit schema, and quarantine corrupt payloads.

    Returns one row per message after deduplication. A payload is valid only if it is exactly one well-formed
    object. Numeric values may be encoded as JSON numbers or strings.
    """
    return feed.ingest_messages(
        Lakehouse.of_session(spark), SchoolData.from_folder(spark, data_dir).messages
    )


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in the feed, and when each was first and last seen.

    Ingestion ignores unknown fields, so use this report to detect upstream schema drift.
    """
    return feed.detect_schema_drift(SchoolData.from_folder(spark, data_dir).messages)


def feed_upsert(
    spark: SparkSession, data_dir: str, *, batches: int = 2, afresh: bool = False
) -> DataFrame:
    """Merge the feed's upserts and deletes into the stored school-year records.

    The latest change by emission time wins for each school and year, regardless of arrival order or redeliveries.
    The table is rebuilt first if it is missing, if the yearly source tables have changed, or if `afresh` is set.
    Returns the current records, each with the ID of the message that last changed it.
    """
    data = SchoolData.from_folder(spark, data_dir)
    lakehouse = Lakehouse.of_session(spark)
    if afresh or _needs_rebuild(lakehouse, MERGED_RECORDS_TABLE, data):
        table = feed.record_table(
            lakehouse, MERGED_RECORDS_TABLE, choose_bucket_count(data.raw_index.count())
        )
        table.overwrite(feed.to_baseline_upserts(data.school_years()))
        record_source_version(lakehouse, MERGED_RECORDS_TABLE, data.version)
    else:
        table = feed.record_table(
            lakehouse,
            MERGED_RECORDS_TABLE,
            get_stored_bucket_count(lakehouse, MERGED_RECORDS_TABLE),
        )
    feed.merge_backlog(table, data.messages, batches)
    return feed.current_records(table.read())


def _run_delivery(
    spark: SparkSession, data_dir: str, afresh: bool, *gold_tables: str
) -> Lakehouse:
    data = SchoolData.from_folder(spark, data_dir)
    lakehouse = Lakehouse.of_session(spark)
    if afresh or _needs_rebuild(lakehouse, SILVER_TABLE, data):
        data.store_silver(lakehouse)
    reissue.apply_delivery(
        lakehouse, data.table("delivery_lines"), data.enrolment, gold_tables
    )
    return lakehouse


def _needs_rebuild(lakehouse: Lakehouse, table: str, data: SchoolData) -> bool:
    is_up_to_date = matches_source_version(lakehouse, table, data.version)
    if not is_up_to_date and lakehouse.exists(table):
        logger.warning(
            "%s was made from other yearly tables, and is built again",
            lakehouse.full_name(table),
        )
    return not is_up_to_date
