"""Bronze layer: raw source data, one table per source."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from cartable.operators.conform import union_tagged
from cartable.operators.profiling import profile_columns
from cartable.session import for_each_concurrently
from cartable.sources.datasets import Dataset
from cartable.sources.files import SourceFiles
from cartable.sources.lakehouse import Lakehouse

Sources = Mapping[Dataset, SourceFiles]


def load_bronze(lakehouse: Lakehouse, sources: Sources) -> None:
    """Overwrite each bronze table from its source files. All sources are opened before any table is written."""
    source_dfs = read_sources(lakehouse, sources)
    for_each_concurrently(
        lakehouse.spark,
        source_dfs,
        lambda table: lakehouse.overwrite(table, source_dfs[table]),
    )


def read_sources(lakehouse: Lakehouse, sources: Sources) -> dict[str, DataFrame]:
    """Return a DataFrame for each source, keyed by bronze table name."""
    return {
        dataset.bronze_table: files.read(lakehouse.spark, dataset)
        for dataset, files in sources.items()
    }


def profile_bronze(lakehouse: Lakehouse, datasets: Iterable[Dataset]) -> DataFrame:
    """Profile each column of the stored bronze tables for reconciliation against the sources."""
    tables = (dataset.bronze_table for dataset in datasets)
    return union_tagged(
        {table: profile_columns(lakehouse.read(table)) for table in tables},
        "table_name",
    )
