"""Persistent log of the tables completed by each refresh run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from cartable.operators.conform import union_tagged
from cartable.sources.folders import Folder
from cartable.sources.lakehouse import Lakehouse

STARTED = "begin.afresh"
RESUMED = "begin.resume"
WROTE = "wrote."


class RunJournal:
    """Track refresh progress with empty marker files named `<run>.<event>`, stored alongside the tables.

    A table's marker is created only after its write has committed, and a file name cannot be partially written.
    """

    def __init__(self, lakehouse: Lakehouse):
        self._lakehouse = lakehouse
        self._folder = Folder(lakehouse.spark, lakehouse.path("_journal"))

    def begin_run(self, resume: bool) -> int:
        """Record the start of a run and return its ID. Unless resuming, all tables are reset to unfinished."""
        run_id = max((previous_id for previous_id, _ in self._events()), default=0) + 1
        self._folder.mark(f"{run_id}.{RESUMED if resume else STARTED}")
        return run_id

    def record(self, run_id: int, table: str) -> None:
        """Record that a run has finished writing a table."""
        self._folder.mark(f"{run_id}.{WROTE}{table}")

    def finished_tables(self) -> dict[str, int]:
        """Map each table written since the last non-resumed run began to the latest run that wrote it."""
        finished: dict[str, int] = {}
        for run_id, event in self._events():
            if event == STARTED:
                finished.clear()
            elif event.startswith(WROTE):
                finished[event.removeprefix(WROTE)] = run_id
        return finished

    def report(self) -> DataFrame:
        """Return each finished table with the run that wrote it and its current row count."""
        counts = {
            table: self._lakehouse.read(table).agg(
                lit(run_id).alias("written_in_run"), count("*").alias("row_count")
            )
            for table, run_id in self.finished_tables().items()
        }
        if not counts:
            raise LookupError(f"no table of {self._lakehouse.database} is finished")
        return union_tagged(counts, "table_name")

    def _events(self) -> list[tuple[int, str]]:
        parts = (name.partition(".") for name in self._folder.names())
        return sorted(
            (int(run_id), event) for run_id, _, event in parts if run_id.isdigit()
        )
