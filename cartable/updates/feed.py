"""The index change feed: JSON messages that upsert and delete index records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from cartable.functions.json_text import mark_numbers, unmark_numbers
from cartable.functions.labels import social_band
from cartable.functions.rows import all_not_null, any_of
from cartable.functions.times import timestamp_literal
from cartable.operators.documents import explode_top_level_fields, with_parsed_json
from cartable.plans.records import (
    INDEX_DEDUP_ORDER,
    OUTPUT_KEY_COLUMNS,
    SCHOOL_YEAR_KEY,
    is_usable_record,
    with_year,
)
from cartable.plans.standardise import COLLEGE, ECOLE, SOURCE_NAMES, standardise
from cartable.sources.datasets import IPS_COLLEGE, IPS_ECOLE, MISSPELLED_NAME_FIELD
from cartable.sources.keyed_table import KeyedTable
from cartable.sources.lakehouse import Lakehouse
from cartable.sources.scratch import cached

RECORDS_TABLE = "silver_feed_records"
QUARANTINE_TABLE = "quarantine_feed_payloads"

UPSERT, DELETE = "upsert", "delete"

# Each topic is named after the source dataset it updates.
TOPIC_LEVELS = {IPS_ECOLE: ECOLE, IPS_COLLEGE: COLLEGE}

# Read every field as a string, because producers encode numeric values as either JSON numbers or strings.
PAYLOAD_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in (*IPS_ECOLE.columns, MISSPELLED_NAME_FIELD.name)
    ]
)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by `message_id`. Redeliveries are exact duplicates, so any copy can be kept.

    Deduplicating before parsing also balances the parsing work, even if input files or broker partitions are skewed.
    """
    return messages.dropDuplicates(["message_id"])


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add `niveau`, `is_valid` and the eleven typed record columns, which are null for a corrupt payload."""
    documents = with_parsed_json(messages, mark_numbers(col("payload")), PAYLOAD_SCHEMA)
    fields = {name: col("document")[source] for name, source in SOURCE_NAMES.items()}
    fields["nom_etablissement"] = coalesce(
        fields["nom_etablissement"], col("document")[MISSPELLED_NAME_FIELD.name]
    )
    fields = {name: unmark_numbers(value) for name, value in fields.items()}
    level = coalesce(
        *(
            when(col("topic") == topic.name, level)
            for topic, level in TOPIC_LEVELS.items()
        )
    )
    parsed = documents.withColumns(
        {"niveau": level, "is_valid": isnotnull("document"), **fields}
    )
    return standardise(parsed.drop("document"))


def ingest_messages(lakehouse: Lakehouse, messages: DataFrame) -> DataFrame:
    """Overwrite the valid records and quarantine tables, and return their union with one row per message."""
    is_corrupt = ~col("is_valid")
    parsed = parse_messages(deduplicate_messages(messages)).withColumn(
        "payload", when(is_corrupt, col("payload"))
    )
    with cached(parsed):
        valid = lakehouse.publish(
            RECORDS_TABLE, parsed.filter("is_valid").drop("payload")
        )
        corrupt = lakehouse.publish(
            QUARANTINE_TABLE, parsed.filter(is_corrupt).drop(*SOURCE_NAMES)
        )
    return valid.unionByName(corrupt, allowMissingColumns=True).drop("topic", "payload")


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the fields and JSON types observed per topic, when they were seen, and whether each field is expected."""
    is_expected = any_of(
        (col("topic") == topic.name) & col("field_name").isin(topic.columns)
        for topic in TOPIC_LEVELS
    )
    return (
        explode_top_level_fields(deduplicate_messages(messages), col("payload"))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("expected", is_expected)
    )


def filter_usable_changes(messages: DataFrame) -> DataFrame:
    """Return applicable school-year changes: deletes and usable upserts that have a level and an emission time."""
    is_applicable = (col("op") == DELETE) | ((col("op") == UPSERT) & is_usable_record())
    parsed = parse_messages(deduplicate_messages(messages))
    changes = with_year(parsed).filter(
        all_not_null(["niveau", "emitted_at"]) & is_applicable
    )
    return changes.select(
        *SCHOOL_YEAR_KEY, "emitted_at", "message_id", "op", *INDEX_DEDUP_ORDER
    )


def to_baseline_upserts(schools: DataFrame) -> DataFrame:
    """Convert school-year records to upserts with null timestamps, so any feed message overrides them."""
    return schools.select(
        *SCHOOL_YEAR_KEY,
        lit(None).cast("timestamp_ntz").alias("emitted_at"),
        lit(None).cast("long").alias("message_id"),
        lit(UPSERT).alias("op"),
        *INDEX_DEDUP_ORDER,
    )


def record_table(lakehouse: Lakehouse, name: str, buckets: int) -> KeyedTable:
    """Return a keyed table that stores the latest change per school and year.

    If that change is a delete, it is kept as a tombstone so that a late-arriving older upsert cannot restore the row.
    """
    return KeyedTable(
        lakehouse,
        name,
        SCHOOL_YEAR_KEY,
        ("emitted_at", "message_id"),
        ("annee",),
        buckets,
    )


def current_records(latest_changes: DataFrame) -> DataFrame:
    """Return non-deleted records with their social band and the ID of the message that last changed them."""
    active_records = latest_changes.filter(col("op") == UPSERT)
    return active_records.select(
        *OUTPUT_KEY_COLUMNS,
        *INDEX_DEDUP_ORDER,
        social_band().alias("categorie_ips"),
        "message_id",
    )


def merge_backlog(table: KeyedTable, messages: DataFrame, num_batches: int = 2) -> None:
    """Merge stored messages in arrival order, split into `num_batches` equal time intervals."""
    if num_batches < 1:
        raise ValueError("the messages need at least one batch")
    start_time, end_time = messages.agg(
        F.min("received_at"), F.max("received_at")
    ).first()
    if start_time is None:
        return
    for batch_number in range(1, num_batches + 1):
        cutoff = timestamp_literal(
            start_time + (end_time - start_time) * batch_number / num_batches
        )
        table.merge(
            filter_usable_changes(messages.filter(col("received_at") <= cutoff))
        )
        messages = messages.filter(col("received_at") > cutoff)
