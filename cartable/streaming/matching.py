"""Interval join between index messages for écoles and enrolment reports, based on emission time."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery

from cartable.functions.rows import all_not_null
from cartable.functions.times import period_number
from cartable.operators.conform import union_by_name, union_tagged
from cartable.operators.grid import salted_join
from cartable.operators.joins import prefilter_by_keys
from cartable.plans.records import with_year
from cartable.plans.standardise import ECOLE
from cartable.sources.lakehouse import Lakehouse
from cartable.streaming.batches import (
    BATCH_ID_COLUMN,
    append_batch,
    start_foreach_batch,
)
from cartable.streaming.message_log import ONE_WEEK, WEEK_COLUMN, MessageLog
from cartable.updates.feed import UPSERT, parse_messages

PAIRS_TABLE = "silver_feed_pairs"
LOG_TABLE = "state_feeds_to_match"

# Values of the log's `feed` column.
INDEX, REPORT = "index", "report"


def match_feeds(
    lakehouse: Lakehouse,
    index_messages: DataFrame,
    reports: DataFrame,
    within: timedelta = timedelta(hours=72),
    every: str | None = None,
) -> StreamingQuery:
    """Append pairs of index messages and reports for the same school and year, emitted at most `within` apart.

    A pair is written in the batch where its second message arrives, with no limit on lateness. The log of both
    feeds is partitioned by emission week, so a batch searches only its own schools in nearby weeks for matches.
    """
    log = MessageLog(
        lakehouse,
        LOG_TABLE,
        "emitted_at",
        key=("message_id", "feed"),
        prepare=_select_match_candidates,
    )
    tolerance_weeks = math.ceil(within / ONE_WEEK)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        weeks = log.admit(batch, batch_id)
        weeks_to_scan = {
            week + offset
            for week in weeks
            for offset in range(-tolerance_weeks, tolerance_weeks + 1)
        }
        logged = log.read().filter(col(WEEK_COLUMN).isin(*weeks_to_scan))
        candidates = prefilter_by_keys(
            logged, log.read_batch(batch_id, weeks), ["uai", "annee"]
        )
        append_batch(
            lakehouse,
            PAIRS_TABLE,
            _join_new_pairs(candidates, batch_id, within),
            batch_id,
        )

    feeds = {INDEX: index_messages.filter(col("op") == UPSERT), REPORT: reports}
    combined_feeds = union_tagged(feeds, "feed", allow_missing=True).filter(
        isnotnull("emitted_at")
    )
    return start_foreach_batch(
        lakehouse, PAIRS_TABLE, combined_feeds, process_batch, every
    )


def _select_match_candidates(messages: DataFrame) -> DataFrame:
    """Drop messages that cannot match and select the columns required by the join."""
    common_columns = ("feed", "message_id", "emitted_at", "uai", "annee")
    upserts = with_year(parse_messages(messages.filter(col("feed") == INDEX)))
    reports = messages.filter(col("feed") == REPORT).withColumnRenamed(
        "rentree_scolaire", "annee"
    )
    feed_candidates = (
        upserts.filter((col("niveau") == ECOLE) & isnotnull("ips_indice")).select(
            *common_columns, "ips_indice"
        ),
        reports.filter(all_not_null(common_columns)).select(
            *common_columns, "nombre_eleves", "nombre_classes"
        ),
    )
    return union_by_name(feed_candidates, allow_missing=True)


def _join_new_pairs(messages: DataFrame, batch_id: int, within: timedelta) -> DataFrame:
    """Return the pairs that include at least one message from this batch.

    Timestamps are bucketed into periods of length `within`. The period is part of the join key, so a message is
    compared only with reports in the same or adjacent periods. The key also includes whether the report is new,
    so two messages from earlier batches are never joined again.
    """
    messages = messages.withColumns(
        {
            "period": period_number(col("emitted_at"), within),
            "new": col(BATCH_ID_COLUMN) == batch_id,
        }
    )
    index_messages = (
        messages.filter(col("feed") == INDEX)
        .withColumn("period", explode(sequence(col("period") - 1, col("period") + 1)))
        .withColumn(
            "new", explode(when(col("new"), lit([True, False])).otherwise(lit([True])))
        )
    )
    join_keys = ("uai", "annee", "period", "new")
    candidates = salted_join(
        index_messages.select(
            *join_keys,
            col("message_id").alias("ips_message_id"),
            "emitted_at",
            "ips_indice",
        ),
        messages.filter(col("feed") == REPORT).select(
            *join_keys,
            col("message_id").alias("effectifs_message_id"),
            col("emitted_at").alias("reported_at"),
            "nombre_eleves",
            "nombre_classes",
        ),
        join_keys,
    )
    return candidates.filter(
        F.abs(col("reported_at") - col("emitted_at")) <= lit(within)
    ).select(
        "ips_message_id",
        "effectifs_message_id",
        "uai",
        "annee",
        "ips_indice",
        "nombre_eleves",
        "nombre_classes",
    )
