"""Helpers for renaming columns and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cartable.functions.rows import explode_records


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col(quoted(name))


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to `<prefix>_<name>` to avoid ambiguous names in a join."""
    return df.toDF(*(f"{prefix}_{name}" for name in df.columns))


def project_as(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a `{new_name: old_name}` mapping. Raise if a column is missing."""
    return df.select(*(column(old).alias(new) for new, old in column_mapping.items()))


def union_by_name(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. Raise on missing columns unless `allow_missing` is set."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def union_tagged(
    dfs: Mapping[str, DataFrame], tag_col: str, allow_missing: bool = False
) -> DataFrame:
    """Union DataFrames as in `union_by_name`, prepending a column `tag_col` with each row's source name."""
    return union_by_name(
        (df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()),
        allow_missing,
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, this starts no Python workers."""
    fields = StructType.fromDDL(schema).fields
    records = (
        {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(fields, row)
        }
        for row in rows
    )
    return spark.range(0, 1, numPartitions=1).select(explode_records(records))
