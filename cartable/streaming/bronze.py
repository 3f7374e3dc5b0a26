"""Streaming ingestion of files and messages into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartable.sources.datasets import Dataset
from cartable.sources.files import DelimitedFiles
from cartable.sources.lakehouse import Lakehouse
from cartable.streaming.batches import start_foreach_batch, build_stream_writer
from cartable.streaming.message_log import MessageLog

FEED_TABLE = "bronze_ips_feed"


def ingest_files(
    lakehouse: Lakehouse,
    dataset: Dataset,
    files: DelimitedFiles,
    every: str | None = None,
) -> StreamingQuery:
    """Append each incoming file to the dataset's bronze table exactly once. A header mismatch fails the query."""
    table = dataset.bronze_table
    writer = build_stream_writer(
        lakehouse, table, files.stream(lakehouse.spark, dataset), every
    )
    return writer.toTable(
        lakehouse.full_name(table),
        format=lakehouse.table_format,
        path=lakehouse.path(table),
    )


def land_messages(
    lakehouse: Lakehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each raw IPS feed message to bronze exactly once, including late and corrupt messages."""
    return start_foreach_batch(
        lakehouse, FEED_TABLE, messages, _feed_log(lakehouse).admit, every
    )


def compact_messages(lakehouse: Lakehouse) -> tuple[int, int]:
    """Compact the small files of the feed's bronze table, and return the file counts before and after.

    The stream must be stopped during compaction, and can then resume from its checkpoint. The data is unchanged.
    """
    table_dir = lakehouse.folder(FEED_TABLE)
    file_count_before = len(table_dir.file_sizes())
    _feed_log(lakehouse).compact()
    return file_count_before, len(table_dir.file_sizes())


def _feed_log(lakehouse: Lakehouse) -> MessageLog:
    return MessageLog(lakehouse, FEED_TABLE, "received_at")
