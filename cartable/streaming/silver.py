"""Streaming jobs that clean index records, match them to enrolment and assign social bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from cartable.functions.rows import all_not_null
from cartable.operators.cleaning import get_incomplete_rows
from cartable.operators.copies import expand_copies
from cartable.plans.data import SchoolData
from cartable.plans.gold import enrich
from cartable.plans.silver import (
    build_silver_with_counts,
    match_counts,
    filter_fanout_counts,
)
from cartable.plans.standardise import RECORD_COLUMNS
from cartable.sources.lakehouse import Lakehouse
from cartable.streaming.batches import append_batch, start_foreach_batch
from cartable.streaming.message_log import MessageLog
from cartable.updates.feed import UPSERT, parse_messages

SILVER_LOG_TABLE = "silver_feed_log"
QUARANTINE_TABLE = "quarantine_feed_upserts"
UPSERTS_TABLE = "state_feed_upserts"
MATCH_COUNTS_TABLE = "state_enrolment_match_counts"

REQUIRED_COLUMNS = ("niveau", *RECORD_COLUMNS)


def store_match_counts(lakehouse: Lakehouse, enrolment: DataFrame) -> None:
    """Store enrolment row counts per join key for `clean_messages`. Rerun whenever enrolment changes."""
    lakehouse.overwrite(MATCH_COUNTS_TABLE, match_counts(enrolment))


def clean_messages(
    lakehouse: Lakehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the silver rows for each complete upsert to a log, and quarantine the remaining upserts."""
    log = MessageLog(lakehouse, UPSERTS_TABLE, "received_at", prepare=_parse_upserts)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        weeks = log.admit(batch.filter(col("op") == UPSERT), batch_id)
        upserts = log.read_batch(batch_id, weeks)
        records = upserts.filter(isnotnull("niveau")).select(
            "message_id", *REQUIRED_COLUMNS
        )
        matched = build_silver_with_counts(
            records, filter_fanout_counts(records, lakehouse.read(MATCH_COUNTS_TABLE))
        )
        append_batch(
            lakehouse, SILVER_LOG_TABLE, enrich(expand_copies(matched)), batch_id
        )
        rejected = get_incomplete_rows(upserts, REQUIRED_COLUMNS).select(
            *batch.columns, "is_valid", "null_columns"
        )
        append_batch(lakehouse, QUARANTINE_TABLE, rejected, batch_id)

    return start_foreach_batch(
        lakehouse, SILVER_LOG_TABLE, messages, process_batch, every
    )


def clean_against_bronze(
    lakehouse: Lakehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Clean, match and assign social bands to incoming index records, quarantining corrupt and incomplete ones.

    Records are matched against a snapshot of bronze enrolment taken when the job starts. The output is append-only:
    later messages and deletes do not remove existing rows.
    """
    store_match_counts(lakehouse, SchoolData.from_bronze(lakehouse).enrolment)
    return clean_messages(lakehouse, messages, every)


def _parse_upserts(upserts: DataFrame) -> DataFrame:
    """Parse upserts, retaining the raw payload only for messages that will be quarantined."""
    return parse_messages(upserts).withColumn(
        "payload", when(~all_not_null(REQUIRED_COLUMNS), col("payload"))
    )
