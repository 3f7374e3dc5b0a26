"""Compaction of the small files that frequent appends leave in a table."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql.functions import col, xxhash64

from cartable.operators.conform import column
from cartable.sources.lakehouse import FILE_FORMATS, Lakehouse

# A file is full at either limit. It is sorted by one task, and compressible rows take far more memory than storage.
TARGET_FILE_BYTES = 128 << 20
FILE_ROWS = 1_000_000

# Minimum number of files in a partition before a streaming job compacts it.
CROWDED = 16


def compact(
    lakehouse: Lakehouse,
    table: str,
    partition_col: str,
    order_by: Sequence[str],
    values: Iterable[int] | None = None,
    min_files: int = 2,
) -> None:
    """Compact and sort partitions that have at least `min_files` files averaging under a quarter of the target size.

    The table must be partitioned by one integer column; `values` limits which partitions are checked. The threshold
    on average size bounds the write amplification of each appended file, regardless of partition size.

    Spark stages the new files and replaces a partition only once all are complete, so a failure neither loses nor
    duplicates rows. Concurrent writes to the table are not allowed. Transactional table formats have their own
    maintenance and are skipped.
    """
    if lakehouse.table_format not in FILE_FORMATS:
        return
    prefix = f"{partition_col}="
    if values is None:
        values = (
            int(name.removeprefix(prefix))
            for name in lakehouse.folder(table).names()
            if name.startswith(prefix)
        )
    file_sizes = (
        (value, lakehouse.folder(f"{table}/{prefix}{value}").file_sizes())
        for value in values
    )
    candidates = {
        value: sizes
        for value, sizes in file_sizes
        if len(sizes) >= max(min_files, 4 * sum(sizes) / TARGET_FILE_BYTES)
    }
    if not candidates:
        return
    table_df = lakehouse.read(table)
    row_counts = dict(
        table_df.filter(col(partition_col).isin(*candidates))
        .groupBy(partition_col)
        .count()
        .collect()
    )
    files_needed = {
        value: max(sum(sizes) / TARGET_FILE_BYTES, row_counts.get(value, 0) / FILE_ROWS)
        for value, sizes in candidates.items()
    }
    to_compact = {
        value: needed
        for value, needed in files_needed.items()
        if len(candidates[value]) >= 4 * needed
    }
    if to_compact:
        df = table_df.filter(col(partition_col).isin(*to_compact))
        # Break ties to avoid skew when many rows share a sort key, such as those of one large batch.
        tiebreaker = xxhash64(*map(column, df.columns))
        repartitioned_df = df.repartitionByRange(
            math.ceil(sum(to_compact.values())), partition_col, *order_by, tiebreaker
        )
        lakehouse.replace_partitions(
            table,
            repartitioned_df.sortWithinPartitions(partition_col, *order_by),
            [partition_col],
        )
