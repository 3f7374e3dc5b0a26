"""Tests that compaction bounds the number of rows per task, regardless of compression ratio."""

import pyarrow.parquet as pq

from cartable.sources import compaction
from cartable.streaming.batches import BATCH_ID_COLUMN, SPAN_COLUMN, append_batch
from tests.support import assert_same_rows, data_files


def test_large_batch_compaction_uses_multiple_tasks_and_is_idempotent(
    spark, lakehouse, monkeypatch
):
    monkeypatch.setattr(compaction, "FILE_ROWS", 1_000, raising=False)
    batch_df = spark.range(0, 4_000, numPartitions=20)
    append_batch(lakehouse, "log", batch_df, 0)
    files = data_files(lakehouse, "log")
    assert len(files) == 4 and all(
        pq.read_metadata(path).num_rows < 1_500 for path in files
    )
    assert_same_rows(lakehouse.read("log").select("id"), batch_df)
    compaction.compact(lakehouse, "log", SPAN_COLUMN, [BATCH_ID_COLUMN])
    assert data_files(lakehouse, "log") == files
