"""A deduplicated log table that stores each message of a stream exactly once."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from cartable.functions.times import period_number
from cartable.sources import compaction
from cartable.sources.lakehouse import Lakehouse
from cartable.sources.scratch import cached
from cartable.streaming.batches import BATCH_ID_COLUMN

# Partition column: weeks since the Unix epoch.
WEEK_COLUMN = "week"
ONE_WEEK = timedelta(weeks=1)


@dataclass(frozen=True)
class MessageLog:
    """A log of messages and their batch IDs, partitioned by the week of the non-null `time_column`.

    A redelivered message is an exact duplicate, so it falls in the same partition as the original. Each batch is
    deduplicated against only its own weeks and message ID range, regardless of the log's size. This also makes
    replays idempotent. Small files in a partition are compacted as they accumulate, sorted by key.

    `prepare` transforms new messages before they are stored and must preserve the key and time columns.
    """

    lakehouse: Lakehouse
    name: str
    time_column: str
    key: tuple[str, ...] = ("message_id",)
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Return all logged messages with their week and batch ID."""
        return self.lakehouse.read(self.name)

    def read_batch(self, batch_id: int, weeks: Collection[int]) -> DataFrame:
        """Return the messages first seen in a batch, reading only the given week partitions."""
        return (
            self.read()
            .filter(col(WEEK_COLUMN).isin(*weeks) & (col(BATCH_ID_COLUMN) == batch_id))
            .drop(WEEK_COLUMN, BATCH_ID_COLUMN)
        )

    def admit(self, messages: DataFrame, batch_id: int) -> list[int]:
        """Append messages that are not already logged, and return the batch's week numbers."""
        week = period_number(col(self.time_column), ONE_WEEK).cast("int")
        with cached(messages):
            weeks, min_id, max_id = messages.agg(
                collect_set(week), F.min("message_id"), F.max("message_id")
            ).first()
            new_messages = messages.dropDuplicates(list(self.key))
            if self.lakehouse.exists(self.name):
                existing = self.read().filter(
                    col(WEEK_COLUMN).isin(weeks)
                    & col("message_id").between(min_id, max_id)
                )
                new_messages = new_messages.join(
                    existing.select(*self.key), list(self.key), "left_anti"
                )
            prepared = self.prepare(new_messages) if self.prepare else new_messages
            self.lakehouse.append(
                self.name,
                prepared.withColumns(
                    {BATCH_ID_COLUMN: lit(batch_id), WEEK_COLUMN: week}
                ),
                [WEEK_COLUMN],
            )
        self.compact(weeks, compaction.CROWDED)
        return weeks

    def compact(self, weeks: Collection[int] | None = None, min_files: int = 2) -> None:
        """Compact small files in the given week partitions, or in all partitions by default."""
        compaction.compact(
            self.lakehouse, self.name, WEEK_COLUMN, self.key, weeks, min_files
        )
