"""Table layout that enables partition pruning when filtering on a single column value."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartable.functions.text import folder_name
from cartable.sources.lakehouse import Lakehouse


@dataclass(frozen=True)
class ClusteredTable:
    """A table with one partition per value of the string column `split_by`, and each file sorted by `order_by`."""

    name: str
    split_by: str
    order_by: tuple[str, ...]

    @property
    def folder_column(self) -> str:
        """The name of the derived partition column. The original value is stored unchanged in the data files."""
        return f"{self.split_by}_folder"

    def overwrite(self, lakehouse: Lakehouse, df: DataFrame) -> None:
        """Overwrite the table. Rebalancing avoids small files and spreads large partitions across tasks."""
        partitioned_df = df.withColumn(
            self.folder_column, folder_name(col(self.split_by))
        )
        clustered_df = partitioned_df.hint(
            "rebalance", self.folder_column, self.order_by[0]
        )
        sorted_df = clustered_df.sortWithinPartitions(
            self.folder_column, *self.order_by
        )
        lakehouse.overwrite(self.name, sorted_df, [self.folder_column])

    def read_value(self, lakehouse: Lakehouse, value: str | None) -> DataFrame:
        """Return the rows where `split_by` equals `value`, scanning only that partition."""
        partition_filter = col(self.folder_column).eqNullSafe(
            folder_name(lit(value).cast("string"))
        )
        return (
            lakehouse.read(self.name).filter(partition_filter).drop(self.folder_column)
        )
