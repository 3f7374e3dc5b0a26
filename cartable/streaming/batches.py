"""Helpers for micro-batch processing with idempotent writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartable.sources import compaction
from cartable.sources.lakehouse import Lakehouse

BATCH_ID_COLUMN = "batch_id"
SLOT_COLUMN = "slot"

# Partition column for tables that micro-batches append to. At one batch a minute, a partition covers about a week.
SPAN_COLUMN = "batch_span"
BATCHES_PER_SPAN = 10_000


def build_stream_writer(
    lakehouse: Lakehouse, name: str, stream_df: DataFrame, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that stores its checkpoint alongside the output tables.

    With a `trigger_interval` such as "1 minute", the query runs until stopped. Otherwise it processes all available
    data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream_df.writeStream.option(
        "checkpointLocation", lakehouse.path(f"_progress/{name}")
    ).trigger(**trigger)


def start_foreach_batch(
    lakehouse: Lakehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to `process_batch`.

    After a failure, the last batch is replayed.
    """
    return (
        build_stream_writer(lakehouse, name, stream_df, trigger_interval)
        .foreachBatch(process_batch)
        .start()
    )


def append_batch(
    lakehouse: Lakehouse, table: str, df: DataFrame, batch_id: int
) -> None:
    """Append rows tagged with their batch ID, and compact small files as they accumulate.

    A replayed batch replaces the rows appended by its previous attempt.
    """
    span = batch_id // BATCHES_PER_SPAN
    df = df.withColumns({BATCH_ID_COLUMN: lit(batch_id), SPAN_COLUMN: lit(span)})
    existing_df = (
        lakehouse.read(table).filter(col(SPAN_COLUMN) == span)
        if lakehouse.exists(table)
        else None
    )
    if (
        existing_df is None
        or existing_df.filter(col(BATCH_ID_COLUMN) == batch_id).isEmpty()
    ):
        lakehouse.append(table, df, [SPAN_COLUMN])
    else:
        lakehouse.replace_partitions(
            table,
            existing_df.filter(col(BATCH_ID_COLUMN) != batch_id).unionByName(df),
            [SPAN_COLUMN],
        )
    compaction.compact(
        lakehouse, table, SPAN_COLUMN, [BATCH_ID_COLUMN], [span], compaction.CROWDED
    )


def update_running_totals(
    lakehouse: Lakehouse,
    table: str,
    increment_df: DataFrame,
    batch_id: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate a batch's increment with the previous batch's totals, then write the new totals and read them back.

    Batches alternate between two partitions, so the table does not grow with the batch count and a replayed batch
    can still read the totals it started from.
    """

    def read_totals(as_of_batch_id: int) -> DataFrame:
        return (
            lakehouse.read(table)
            .filter(
                (col(SLOT_COLUMN) == as_of_batch_id % 2)
                & (col(BATCH_ID_COLUMN) == as_of_batch_id)
            )
            .drop(SLOT_COLUMN, BATCH_ID_COLUMN)
        )

    if lakehouse.exists(table):
        increment_df = increment_df.unionByName(
            read_totals(batch_id - 1), allowMissingColumns=True
        )
    totals_df = aggregate(increment_df).withColumns(
        {BATCH_ID_COLUMN: lit(batch_id), SLOT_COLUMN: lit(batch_id % 2)}
    )
    lakehouse.replace_partitions(table, totals_df, [SLOT_COLUMN])
    return read_totals(batch_id)
