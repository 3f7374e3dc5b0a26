"""Idempotent, resumable refresh of all thirteen tables from the source files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from itertools import takewhile

from pyspark.sql import DataFrame

from cartable.operators.conform import union_tagged
from cartable.plans.bronze import Sources, read_sources
from cartable.plans.data import SchoolData
from cartable.plans.gold import GOLD_TABLES, check_star_integrity, profile_tables
from cartable.plans.journal import RunJournal
from cartable.plans.silver import SILVER_TABLE, read_silver
from cartable.session import default_settings, for_each_concurrently
from cartable.sources.datasets import DATASETS
from cartable.sources.lakehouse import Lakehouse

logger = logging.getLogger(__name__)

# Tables per layer, with the layers in build order.
LAYERS = {
    "bronze": tuple(dataset.bronze_table for dataset in DATASETS),
    "silver": (SILVER_TABLE,),
    "gold": tuple(GOLD_TABLES),
}

# A refresh writes each table in full alongside its previous version, so use stronger compression than Spark's default.
COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def refresh(
    lakehouse: Lakehouse,
    sources: Sources | None = None,
    layers: Collection[str] = tuple(LAYERS),
    resume: bool = False,
) -> None:
    """Rebuild the selected layers, each from the previous layer's stored tables. A failure stops the run.

    If a write fails, the table keeps its previous data.

    With `resume`, continue the last refresh on the same sources. Tables it already finished are skipped
    unless an upstream table has been written since.
    """
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(
            f"unknown layers {sorted(unknown)}; choose from {list(LAYERS)}"
        )
    if "bronze" in layers and (
        missing := [
            dataset.name for dataset in DATASETS if dataset not in (sources or {})
        ]
    ):
        raise ValueError(f"bronze needs a location for {missing}")

    journal = RunJournal(lakehouse)
    run_id = journal.begin_run(resume)
    with default_settings(lakehouse.spark, COMPRESSION_SETTINGS):
        for layer in LAYERS:
            if layer in layers and (
                tables := _pending_tables(lakehouse, journal, layer)
            ):
                _write_tables(
                    lakehouse,
                    tables,
                    _make_table_writer(lakehouse, sources, layer, tables),
                    journal,
                    run_id,
                )
    if "gold" in layers:
        check_star_integrity(lakehouse)


def profile_lakehouse(lakehouse: Lakehouse) -> DataFrame:
    """Return the layer, row count, distinct row count and pupil total for each of the thirteen tables."""
    profiles = union_tagged(
        {layer: profile_tables(lakehouse, tables) for layer, tables in LAYERS.items()},
        "layer",
    )
    return profiles.select(
        "table_name", "layer", "row_count", "distinct_rows", "pupils"
    )


def _pending_tables(lakehouse: Lakehouse, journal: RunJournal, layer: str) -> list[str]:
    """Return the layer's tables that are unfinished, missing, or older than a table in an upstream layer."""
    run_id_by_table = journal.finished_tables()
    upstream_layers = takewhile(lambda name: name != layer, LAYERS)
    latest_upstream_run = max(
        (
            run_id_by_table.get(table, 0)
            for name in upstream_layers
            for table in LAYERS[name]
        ),
        default=0,
    )
    up_to_date = {
        table
        for table, run_id in run_id_by_table.items()
        if run_id >= latest_upstream_run
    }
    return [
        table
        for table in LAYERS[layer]
        if table not in up_to_date or not lakehouse.exists(table)
    ]


def _make_table_writer(
    lakehouse: Lakehouse, sources: Sources, layer: str, tables: list[str]
) -> Callable[[str], None]:
    """Read the layer's inputs and return a function that overwrites one of its tables."""
    if layer == "bronze":
        pending_sources = {
            dataset: files
            for dataset, files in sources.items()
            if dataset.bronze_table in tables
        }
        source_dfs = read_sources(lakehouse, pending_sources)
        return lambda table: lakehouse.overwrite(table, source_dfs[table])
    if layer == "silver":
        return lambda _: SchoolData.from_bronze(lakehouse).store_silver(lakehouse)
    silver = read_silver(lakehouse)
    return lambda table: lakehouse.overwrite(table, GOLD_TABLES[table](silver))


def _write_tables(
    lakehouse: Lakehouse,
    tables: list[str],
    writer: Callable[[str], None],
    journal: RunJournal,
    run_id: int,
) -> None:
    def write_table(table: str) -> None:
        try:
            writer(table)
        except Exception:
            logger.error(
                "run %d failed to write %s", run_id, lakehouse.full_name(table)
            )
            raise
        journal.record(run_id, table)
        logger.info("run %d wrote %s", run_id, lakehouse.full_name(table))

    for_each_concurrently(lakehouse.spark, tables, write_table)
