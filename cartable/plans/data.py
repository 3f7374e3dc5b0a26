"""Access to the raw tables and the derived views that jobs use as input."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartable.operators.cleaning import drop_incomplete_rows
from cartable.operators.joins import is_broadcastable
from cartable.plans import records, silver
from cartable.plans.standardise import (
    standardise,
    union_enrolment_sources,
    union_index_sources,
)
from cartable.plans.stored_records import (
    ENROLMENT_RECORDS_TABLE,
    INDEX_RECORDS_TABLE,
    get_record_store,
)
from cartable.session import default_settings
from cartable.sources.datasets import DATASETS, IPS_FEED_SCHEMA
from cartable.sources.folders import Folder
from cartable.sources.lakehouse import Lakehouse, get_session_format
from cartable.sources.versions import (
    StaleTableError,
    matches_source_version,
    record_source_version,
    compute_version,
)


@dataclass(frozen=True)
class SchoolData:
    """Views over the raw tables, which the `table` callable loads by name.

    If `stored` is set, the deduplicated school-year records are read from that lakehouse instead of being
    recomputed. They must have been built from the same version of the raw tables.
    """

    table: Callable[[str], DataFrame]
    stored: Lakehouse | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> SchoolData:
        """Read from `bronze_<table>` folders in the session's table format, falling back to `<table>.parquet`."""
        folder = Folder(spark, data_dir)

        @cache
        def read_table(name: str) -> DataFrame:
            if folder.holds(f"bronze_{name}"):
                return spark.read.load(
                    f"{data_dir}/bronze_{name}", get_session_format(spark)
                )
            return spark.read.parquet(f"{data_dir}/{name}.parquet")

        return cls(read_table, get_record_store(spark))

    @classmethod
    def from_bronze(cls, lakehouse: Lakehouse) -> SchoolData:
        """Read from the lakehouse's bronze tables."""
        return cls(cache(lambda name: lakehouse.read(f"bronze_{name}")))

    def optional_table(self, name: str) -> DataFrame | None:
        """Return a raw table, or None if its path does not exist."""
        try:
            return self.table(name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    @cached_property
    def raw_index(self) -> DataFrame:
        """All index rows for both school levels, as strings."""
        return union_index_sources(self.table("ips_ecole"), self.table("ips_college"))

    @cached_property
    def index(self) -> DataFrame:
        """All index rows for both school levels, with typed columns."""
        return standardise(self.raw_index)

    @cached_property
    def complete_index(self) -> DataFrame:
        """The index rows that reach silver. Avoids reading enrolment when duplicate counts do not matter."""
        return drop_incomplete_rows(self.index)

    @cached_property
    def enrolment(self) -> DataFrame:
        """All enrolment rows for both school levels."""
        return union_enrolment_sources(
            self.table("effectifs_ecole"), self.table("effectifs_college")
        )

    @cached_property
    def version(self) -> str:
        """The source version, which changes whenever any of the four yearly tables is rewritten."""
        return compute_version(*(self.table(dataset.name) for dataset in DATASETS))

    @cached_property
    def match_counts(self) -> DataFrame:
        """The fan-out of index rows in the enrolment join. Materialised on first access for large tables."""
        return silver.prepare_counts_for_join(self.index, self.enrolment)

    @cached_property
    def silver(self) -> DataFrame:
        """Silver rows with a `copies` count, including `niveau`."""
        return silver.build_silver_with_counts(self.index, self.match_counts)

    @cached_property
    def silver_rows(self) -> DataFrame:
        """Silver rows with duplicates expanded, including `niveau`."""
        return silver.silver_rows(self.index, self.match_counts)

    @cached_property
    def messages(self) -> DataFrame:
        """The stored index feed messages, without the bronze partition columns."""
        return self.table("ips_feed").select(StructType.fromDDL(IPS_FEED_SCHEMA).names)

    def school_years(self, up_to: str = records.INDEX_DEDUP_ORDER[-1]) -> DataFrame:
        """Return one index record per school and year."""
        if self.stored:
            columns = records.dedup_order_through(records.INDEX_DEDUP_ORDER, up_to)
            return self._stored_records(INDEX_RECORDS_TABLE).select(
                *records.OUTPUT_KEY_COLUMNS, *columns, "categorie_ips"
            )
        return records.school_years(self.index, up_to)

    def enrolment_years(
        self, up_to: str = records.ENROLMENT_DEDUP_ORDER[-1]
    ) -> DataFrame:
        """Return one enrolment record per school and year."""
        if self.stored:
            columns = records.dedup_order_through(records.ENROLMENT_DEDUP_ORDER, up_to)
            return self._stored_records(ENROLMENT_RECORDS_TABLE).select(
                *records.OUTPUT_KEY_COLUMNS, *columns
            )
        return records.enrolment_years(self.enrolment, up_to)

    def store_silver(self, lakehouse: Lakehouse) -> None:
        """Overwrite the lakehouse's silver table, discarding any deliveries previously applied to it."""
        if is_broadcastable(self.raw_index):
            df = silver.rebalance_by_level_and_year(self.silver_rows)
            settings = {}
        else:
            df = silver.rebalance_small_partitions(self.silver_rows, self.raw_index)
            settings = silver.CONCURRENT_WRITER_SETTINGS
        with default_settings(lakehouse.spark, settings):
            lakehouse.overwrite(silver.SILVER_TABLE, df, silver.SILVER_PARTITIONS)
        record_source_version(lakehouse, silver.SILVER_TABLE, self.version)

    def _stored_records(self, table: str) -> DataFrame:
        df = self.stored.read(table)
        if not matches_source_version(self.stored, table, self.version):
            raise StaleTableError(
                f"{table} was made from other raw tables; run silver_bucketed_records again"
            )
        return df
