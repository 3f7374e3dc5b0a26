"""Materialise and cache intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cartable.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the configured checkpoint directory, or None if it is not set."""
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory in local mode only."""
    if checkpoint_dir := get_configured_checkpoint_dir(spark):
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to the scratch directory and read them back. The files are kept until the application exits.

    This truncates the lineage like a checkpoint, and also gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    temp_dir = Folder(spark, get_scratch_dir(spark)).new_temporary_child()
    rows.write.parquet(temp_dir.path, mode="append")
    return spark.read.schema(rows.schema).parquet(temp_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="cartable-", ignore_cleanup_errors=True)
