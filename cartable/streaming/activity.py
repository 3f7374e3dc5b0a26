"""Activity metrics for monitoring the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from cartable.functions.times import seconds_between
from cartable.sources.lakehouse import Lakehouse
from cartable.streaming.batches import update_running_totals, start_foreach_batch
from cartable.streaming.message_log import MessageLog
from cartable.updates.feed import DELETE, parse_messages

ACTIVITY_TABLE = "gold_feed_activity"
ARRIVALS_TABLE = "state_feed_arrivals"
TOTALS_TABLE = "state_feed_daily_totals"

# A message is late when the broker receives it more than this many seconds after it was emitted.
LATE_AFTER_SECONDS = 3600


def follow_activity(
    lakehouse: Lakehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track the feed's volume, deletes, corrupt payloads and lateness per topic and emission date.

    Each micro-batch adds its new messages to the previous batch's totals, so a late message updates its day without
    rereading that day's messages.
    """
    message_log = MessageLog(
        lakehouse, ARRIVALS_TABLE, "received_at", prepare=_compute_arrival_metrics
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        weeks = message_log.admit(batch_df.filter(isnotnull("emitted_at")), batch_id)
        totals_df = update_running_totals(
            lakehouse,
            TOTALS_TABLE,
            message_log.read_batch(batch_id, weeks),
            batch_id,
            _aggregate_daily_totals,
        )
        lakehouse.overwrite(ACTIVITY_TABLE, totals_df)

    return start_foreach_batch(
        lakehouse, ACTIVITY_TABLE, messages, process_batch, every
    )


def _compute_arrival_metrics(messages: DataFrame) -> DataFrame:
    """Compute each message's contribution to the daily totals."""
    delay = seconds_between(col("emitted_at"), col("received_at"))
    return parse_messages(messages).select(
        "message_id",
        "received_at",
        "topic",
        col("emitted_at").cast("date").alias("emitted_day"),
        lit(1).alias("messages"),
        col("op").eqNullSafe(DELETE).cast("int").alias("deletes"),
        (~col("is_valid")).cast("int").alias("corrupt_messages"),
        (delay > LATE_AFTER_SECONDS).cast("int").alias("late_messages"),
        delay.cast("double").alias("max_delay_seconds"),
    )


def _aggregate_daily_totals(parts: DataFrame) -> DataFrame:
    counters = (
        F.sum(name).alias(name)
        for name in ("messages", "deletes", "corrupt_messages", "late_messages")
    )
    return parts.groupBy("topic", "emitted_day").agg(
        *counters, F.max("max_delay_seconds").alias("max_delay_seconds")
    )
