"""Track the source version of derived tables, so that jobs do not build on stale data."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from cartable.operators.joins import estimate_size_bytes
from cartable.sources.lakehouse import Lakehouse

SOURCE_VERSION_PREFIX = "_made_from"


class StaleTableError(RuntimeError):
    """Raised when a table is out of date relative to its sources."""


def compute_version(*tables: DataFrame) -> str:
    """Return a hash of each table's input file names and estimated size. Relies on Spark never reusing a file name."""
    fingerprints = [
        (
            sorted(path.rpartition("/")[2] for path in df.inputFiles()),
            estimate_size_bytes(df),
        )
        for df in tables
    ]
    return hashlib.sha256(repr(fingerprints).encode()).hexdigest()[:32]


def record_source_version(lakehouse: Lakehouse, table: str, version: str) -> None:
    """Record the source version as an empty marker file in the table directory. An overwrite removes the marker."""
    lakehouse.folder(table).mark(
        f"{SOURCE_VERSION_PREFIX}.{len(_list_source_versions(lakehouse, table)):09d}.{version}"
    )


def matches_source_version(lakehouse: Lakehouse, table: str, version: str) -> bool:
    """Return whether the table exists and `version` is its latest recorded source version."""
    return _list_source_versions(lakehouse, table)[-1:] == [
        version
    ] and lakehouse.exists(table)


def _list_source_versions(lakehouse: Lakehouse, table: str) -> list[str]:
    return [
        name.rpartition(".")[2]
        for name in lakehouse.folder(table).names()
        if name.startswith(SOURCE_VERSION_PREFIX)
    ]
