"""A merge-on-read table that keeps one row per key and supports upserts."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from cartable.functions.rows import all_of, any_of
from cartable.operators.cleaning import deduplicate_by_key
from cartable.operators.joins import prefilter_by_keys
from cartable.sources import compaction
from cartable.sources.lakehouse import Lakehouse

# A table of up to this many rows only needs one bucket.
BASE_ROWS_PER_BUCKET = 125_000

BUCKET_PREFIX = "bucket_of_"
PENDING_CHANGES_SUFFIX = "_changes"

# Pending changes are compacted into the base table once they reach this fraction of its size.
COMPACTION_THRESHOLD = 0.25


def choose_bucket_count(expected_rows: int) -> int:
    """Return a bucket count for the expected table size: about 90 for a billion rows, and 2,800 for a trillion.

    Each key lookup scans one partition, while the catalog lists them all, so partition size and count scale together.
    """
    return max(1, math.ceil(math.sqrt(expected_rows / BASE_ROWS_PER_BUCKET)))


def get_stored_bucket_count(lakehouse: Lakehouse, table: str) -> int | None:
    """Return the bucket count that a keyed table was created with, or None if the table does not exist."""
    if not lakehouse.exists(table + PENDING_CHANGES_SUFFIX):
        return None
    return int(
        _bucket_column(lakehouse.read(table + PENDING_CHANGES_SUFFIX)).removeprefix(
            BUCKET_PREFIX
        )
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the row with the highest `precedence` for each key, or the lowest with `keep=F.min`.

    Merges are therefore idempotent and order-independent. A merge only appends to a small table of pending changes,
    which are applied on read. Once large enough relative to the base table, they are compacted into it, so the
    amortised cost of a merge depends on the size of the changes rather than the size of the table.

    The base table is partitioned by `split_by`, whose values never change for a key, and by a hash bucket of the
    key. Compactions and lookups touch only the partitions that contain their keys.
    """

    lakehouse: Lakehouse
    name: str
    key: tuple[str, ...]
    precedence: tuple[str, ...]
    split_by: tuple[str, ...]
    buckets: int
    keep: Callable[[Column], Column] = F.max

    @property
    def partition_by(self) -> tuple[str, ...]:
        """The partition columns.

        The bucket column's name includes the count, so a merge with another count fails instead of duplicating keys.
        """
        return (*self.split_by, f"{BUCKET_PREFIX}{self.buckets}")

    @property
    def waiting_name(self) -> str:
        """The name of the table of pending changes that have not been compacted yet."""
        return self.name + PENDING_CHANGES_SUFFIX

    def read(self) -> DataFrame:
        """Return the current rows with their partition columns. Only keys with pending changes are deduplicated."""
        base_df = self._stored()
        pending_df = self.lakehouse.read(self.waiting_name)
        changed_keys_df = pending_df.select(xxhash64(*self.key).alias("_changed"))
        has_change = xxhash64(*self.key) == col("_changed")
        merged_df = self._winners(
            base_df.join(changed_keys_df, has_change, "left_semi").unionByName(
                pending_df
            )
        )
        return base_df.join(changed_keys_df, has_change, "left_anti").unionByName(
            merged_df
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the base rows and all pending changes for the keys in `df`, without deduplicating them."""
        pruned_df = self._stored().filter(self._partitions_of(self._with_bucket(df)))
        return prefilter_by_keys(
            pruned_df.unionByName(self.lakehouse.read(self.waiting_name)), df, self.key
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table and clear its pending changes. Keys must be unique in `df`."""
        df = self._with_bucket(df)
        self.lakehouse.overwrite(
            self.name, df.hint("rebalance", *self.partition_by), self.partition_by
        )
        self.lakehouse.overwrite(self.waiting_name, df.limit(0))

    def merge(self, changes_df: DataFrame, final: Column | None = None) -> None:
        """Upsert the changes. If compaction is due, it runs first and drops pending changes not matching `final`."""
        if self.lakehouse.exists(self.waiting_name):
            self._check_buckets(self.lakehouse.read(self.waiting_name))
            if self._fold_is_due():
                self.fold(final)
        self.lakehouse.append(
            self.waiting_name, self._winners(self._with_bucket(changes_df))
        )

    def fold(self, final: Column | None = None) -> None:
        """Compact pending changes into the affected partitions, then clear them. Safe to retry after a failure."""
        pending_df = self.lakehouse.read(self.waiting_name)
        changes_df = pending_df if final is None else pending_df.filter(final)
        merged_df = self._winners(
            self._stored()
            .filter(self._partitions_of(changes_df))
            .unionByName(changes_df)
        )
        self.lakehouse.replace_partitions(
            self.name,
            merged_df.hint("rebalance", *self.partition_by),
            self.partition_by,
        )
        self.lakehouse.overwrite(self.waiting_name, pending_df.limit(0))

    def _fold_is_due(self) -> bool:
        """Return whether compaction is due.

        The base table's files are listed only once the pending changes reach the file count or size threshold.
        """
        pending_sizes = self.lakehouse.folder(self.waiting_name).file_sizes()
        if (
            len(pending_sizes) < compaction.CROWDED
            and sum(pending_sizes) < compaction.TARGET_FILE_BYTES
        ):
            return False
        base_sizes = self.lakehouse.folder(self.name).file_sizes()
        return len(pending_sizes) >= len(base_sizes) or sum(
            pending_sizes
        ) >= COMPACTION_THRESHOLD * sum(base_sizes)

    def _stored(self) -> DataFrame:
        if self.lakehouse.exists(self.name):
            return self._check_buckets(self.lakehouse.read(self.name))
        return self._check_buckets(self.lakehouse.read(self.waiting_name)).limit(0)

    def _check_buckets(self, df: DataFrame) -> DataFrame:
        if self.partition_by[-1] not in df.columns:
            raise ValueError(
                f"table {self.name} was stored with {_bucket_column(df)}, not {self.partition_by[-1]}"
            )
        return df

    def _winners(self, df: DataFrame) -> DataFrame:
        group_cols = list(dict.fromkeys((*self.partition_by, *self.key)))
        other_cols = [
            name for name in df.columns if name not in (*group_cols, *self.precedence)
        ]
        return deduplicate_by_key(
            df, group_cols, [*self.precedence, *other_cols], self.keep
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(*self.key), lit(self.buckets)).cast("int")
        return df.withColumn(self.partition_by[-1], bucket)

    def _partitions_of(self, df: DataFrame) -> Column:
        """Build a filter for the partitions in `df`. Collects at most one bucket ID per partition to the driver."""
        bucket_col = self.partition_by[-1]
        splits = (
            df.groupBy(*self.split_by)
            .agg(collect_set(bucket_col).alias("buckets"))
            .collect()
        )
        return any_of(
            all_of(col(name).eqNullSafe(split[name]) for name in self.split_by)
            & col(bucket_col).isin(split.buckets)
            for split in splits
        )


def _bucket_column(df: DataFrame) -> str:
    return next(name for name in df.columns if name.startswith(BUCKET_PREFIX))
