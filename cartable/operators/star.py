"""Star schema dimensions and fact-to-dimension joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, monotonically_increasing_id

from cartable.operators.conform import union_tagged
from cartable.operators.joins import lookup_join, count_rows_per_key


class IntegrityError(RuntimeError):
    """Raised on a referential integrity violation between a fact table and its dimensions."""


@dataclass(frozen=True)
class Dimension:
    """A dimension, defined by its name and attribute columns."""

    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        """The name of the integer surrogate key column, for star schemas that use one."""
        return f"{self.name}_key"

    def members(self, df: DataFrame) -> DataFrame:
        """Return the distinct combinations of the dimension's attributes in `df`."""
        return df.select(*self.columns).distinct()

    def keyed_members(self, df: DataFrame) -> DataFrame:
        """Return the members with a unique surrogate key. Keys are stable only once the result is materialised.

        Each partition numbers its own rows, which needs no global sort and, unlike a hash, cannot collide.
        """
        members_df = self.members(df).sortWithinPartitions(*self.columns)
        return members_df.select(
            monotonically_increasing_id().alias(self.key), *self.columns
        )


def star_join(df: DataFrame, dimensions: Iterable[DataFrame]) -> DataFrame:
    """Inner join `df` to each dimension table on their common columns, dropping unmatched rows."""
    for dim_df in dimensions:
        df = lookup_join(
            df, dim_df, [name for name in dim_df.columns if name in df.columns]
        )
    return df


def check_foreign_keys(
    fact_df: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> None:
    """Raise `IntegrityError` unless every foreign key in the fact table matches exactly one dimension row."""
    fact_keys_df = fact_df.unpivot(
        [], [dimension.key for dimension in dimensions], "key_name", "key"
    )
    dim_keys_df = union_tagged(
        {
            dimension.key: dim_df.select(col(dimension.key).alias("key"))
            for dimension, dim_df in dimensions.items()
        },
        "key_name",
    )
    counts_df = count_rows_per_key(fact_keys_df, dim_keys_df, ["key_name", "key"])
    violation = counts_df.filter(
        (col("left_rows") > 0) & ((col("right_rows") != 1) | isnull("key"))
    ).first()
    if violation:
        raise IntegrityError(
            f"{violation.key_name} = {violation.key} finds {violation.right_rows} dimension rows"
        )
