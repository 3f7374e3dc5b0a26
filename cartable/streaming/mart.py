"""Streaming mart over the feed's current records, updated as they are corrected, reassigned or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from cartable.functions.aggregates import weighted_mean
from cartable.functions.rows import explode_records
from cartable.plans.records import SCHOOL_YEAR_KEY
from cartable.sources.keyed_table import KeyedTable
from cartable.sources.lakehouse import Lakehouse
from cartable.streaming.batches import (
    BATCH_ID_COLUMN,
    update_running_totals,
    start_foreach_batch,
)
from cartable.updates.feed import UPSERT, filter_usable_changes

LIVE_MART_TABLE = "gold_live_ips_by_academie"
LATEST_CHANGES_TABLE = "state_feed_winners"
HISTOGRAM_TABLE = "state_feed_index_histogram"

# Change columns required by the mart. The first two determine which change is the latest.
CHANGE_COLUMNS = (
    "emitted_at",
    "message_id",
    "op",
    "academie",
    "ips_indice",
    "effectifs",
)
LATEST_CHANGES_BUCKETS = 64


def follow_ips_by_academie(
    lakehouse: Lakehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a mart of the feed's current records per académie and year, applying upserts and deletes.

    The latest change by emission time wins for each school and year. Counts support retractions but min and max
    do not, so the job stores a histogram of records per index value and derives the mart from it.
    The state table holds the latest change per key, and a batch reads only the years and buckets of its own keys.
    """
    latest_changes = KeyedTable(
        lakehouse,
        LATEST_CHANGES_TABLE,
        SCHOOL_YEAR_KEY,
        CHANGE_COLUMNS,
        ("annee",),
        LATEST_CHANGES_BUCKETS,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changes = filter_usable_changes(batch).select(
            *SCHOOL_YEAR_KEY, *CHANGE_COLUMNS, lit(batch_id).alias(BATCH_ID_COLUMN)
        )
        # Leave this batch's changes pending, because a replay needs the state from before the batch.
        latest_changes.merge(changes, final=col(BATCH_ID_COLUMN) < batch_id)
        affected = latest_changes.candidates(
            lakehouse.read(latest_changes.waiting_name).filter(
                col(BATCH_ID_COLUMN) == batch_id
            )
        )
        histogram = update_running_totals(
            lakehouse,
            HISTOGRAM_TABLE,
            _compute_record_deltas(affected, batch_id),
            batch_id,
            _aggregate_histogram,
        )
        lakehouse.overwrite(LIVE_MART_TABLE, _build_mart(histogram))

    return start_foreach_batch(
        lakehouse, LIVE_MART_TABLE, messages, process_batch, every
    )


def _compute_record_deltas(changes: DataFrame, batch_id: int) -> DataFrame:
    """Return deltas per school and year: -1 for the record before the batch and +1 for the current record."""
    change = struct(*CHANGE_COLUMNS)
    retraction = {
        "schools": -1,
        "record": F.max(when(col(BATCH_ID_COLUMN) < batch_id, change)),
    }
    addition = {
        "schools": 1,
        "record": F.max(when(col(BATCH_ID_COLUMN) <= batch_id, change)),
    }
    entries = changes.groupBy(*SCHOOL_YEAR_KEY).agg(
        explode_records([retraction, addition])
    )
    pupil_delta = col("schools") * col("record.effectifs")
    return entries.filter(col("record.op") == UPSERT).select(
        "record.academie",
        "annee",
        "record.ips_indice",
        "schools",
        pupil_delta.alias("pupils"),
    )


def _aggregate_histogram(entries: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("schools", "pupils"))
    return (
        entries.groupBy("academie", "annee", "ips_indice")
        .agg(*sums)
        .filter(col("schools") > 0)
    )


def _build_mart(histogram: DataFrame) -> DataFrame:
    return histogram.groupBy("academie", "annee").agg(
        F.sum("schools").alias("nombre_ecoles"),
        F.sum("pupils").alias("total_eleves"),
        weighted_mean("ips_indice", "schools").alias("ips_moyenne"),
        F.min("ips_indice").alias("ips_min"),
        F.max("ips_indice").alias("ips_max"),
    )
