"""Read and write access to the database of bronze, silver and gold tables."""

from __future__ import annotations

import json
import logging
import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartable.operators.conform import quoted
from cartable.sources.folders import Folder
from cartable.sources.scratch import get_configured_checkpoint_dir, new_scratch_path

logger = logging.getLogger(__name__)

DATABASE_SETTING = "spark.cartable.database"
LOCATION_SETTING = "spark.cartable.location"
FORMAT_SETTING = "spark.cartable.format"

# Formats whose tables are plain directories of files. Any other, such as `iceberg`, manages its own commits.
FILE_FORMATS = ("parquet", "orc")

# Markers that completed batch writes and streaming writes leave in the table directory.
COMMIT_MARKERS = ("_SUCCESS", "_spark_metadata")
NO_COMMIT_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Appended to a table's name to get the staging directory used for overwrites.
STAGING_SUFFIX = "__incoming"

# An empty partitioned table has no data file to infer a schema from, so the schema is saved in a sidecar file.
SCHEMA_FILE_NAME = "_columns.json"

Layout = Callable[[DataFrameWriter], DataFrameWriter]


def get_session_format(spark: SparkSession) -> str:
    """Return the table format configured for the session, defaulting to Parquet."""
    return spark.conf.get(FORMAT_SETTING, "parquet")


@dataclass(frozen=True)
class Lakehouse:
    """Catalog tables of one database, each stored in a directory of the same name under `location`."""

    spark: SparkSession
    database: str
    location: str
    table_format: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        table_format: str = "parquet",
    ) -> Lakehouse:
        """Open a database, creating it if needed. Without `location`, the catalog determines the directory."""
        create_sql = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
        if location:
            location = Folder(spark, location).path
            spark.sql(
                f"{create_sql} LOCATION :location",
                {"database": database, "location": location},
            )
        else:
            spark.sql(create_sql, {"database": database})
            location = spark.catalog.getDatabase(database).locationUri
        return cls(spark, database, location, table_format)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty database in the scratch directory."""
        location = new_scratch_path(spark, "cartable")
        return cls.open(spark, location.rpartition("/")[2], location)

    @classmethod
    def of_session(cls, spark: SparkSession) -> Lakehouse:
        """Open the database configured by `spark.cartable.*`, or a scratch database if none is configured."""
        database = spark.conf.get(DATABASE_SETTING, None)
        if not database:
            scratch = cls.scratch(spark)
            retention = (
                "until they are removed by hand"
                if get_configured_checkpoint_dir(spark)
                else "only until this process ends"
            )
            logger.info(
                "no database is named, so tables go to %s and stay %s",
                scratch.location,
                retention,
            )
            return scratch
        return cls.open(
            spark,
            database,
            spark.conf.get(LOCATION_SETTING, None),
            get_session_format(spark),
        )

    def full_name(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{table}"

    def path(self, name: str) -> str:
        """Return the path of a table or other directory under the database location."""
        return f"{self.location}/{name}"

    def folder(self, name: str) -> Folder:
        """Return a `Folder` for file system operations on `path(name)`."""
        return Folder(self.spark, self.path(name))

    def exists(self, table: str) -> bool:
        """Return whether the table exists, registering it in the catalog if an earlier session committed it."""
        return self.spark.catalog.tableExists(
            self.full_name(table)
        ) or self._register_stored(table)

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table, so that writes from streams and other sessions are visible."""
        if not self.exists(table):
            raise LookupError(f"table {self.full_name(table)} has not been written")
        self.spark.catalog.refreshTable(self.full_name(table))
        return self.spark.read.table(self.full_name(table))

    def overwrite(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table's data and schema. If computing or writing `df` fails, the old table stays intact."""
        self._replace(
            table,
            df,
            lambda writer: (
                writer.partitionBy(*partition_by) if partition_by else writer
            ),
        )
        if partition_by and self.table_format in FILE_FORMATS:
            metadata = {
                "schema": df.schema.toNullable().jsonValue(),
                "partition_by": list(partition_by),
            }
            self.folder(table).write_note(SCHEMA_FILE_NAME, json.dumps(metadata))

    def overwrite_bucketed(
        self, table: str, df: DataFrame, key: Sequence[str], num_buckets: int
    ) -> None:
        """Like `overwrite`, but bucket and sort the table by `key` and record the bucketing in the catalog."""
        self._replace(
            table, df, lambda writer: writer.bucketBy(num_buckets, *key).sortBy(*key)
        )

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.overwrite(table, df)
        return self.read(table)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `df` as new files, creating the table if needed."""
        if self._is_laid_out(table, partition_by):
            # A random attempt ID prevents this write from committing files left behind by a killed application.
            attempt_option = f"'mapreduce.job.application.attempt.id' = '{secrets.randbelow(1 << 30) + 1}'"
            self._insert(f"INTO {self.full_name(table)} WITH ({attempt_option})", df)
        else:
            self.overwrite(table, df, partition_by)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Dynamically overwrite only the partitions present in `df`, creating the table if needed."""
        if not self._is_laid_out(table, partition_by):
            self.overwrite(table, df, partition_by)
        elif self.table_format in FILE_FORMATS:
            self._insert(
                f"OVERWRITE {self.full_name(table)} WITH ('partitionOverwriteMode' = 'dynamic')",
                df,
            )
        else:
            df.writeTo(self.full_name(table)).overwritePartitions()

    @staticmethod
    def _insert(target_clause: str, df: DataFrame) -> None:
        df.sparkSession.sql(
            f"INSERT {target_clause} BY NAME SELECT * FROM {{rows}}", rows=df
        )

    def _is_laid_out(self, table: str, partition_by: Sequence[str]) -> bool:
        """Return whether the table exists; raise if its partition columns differ from `partition_by`."""
        if not self.exists(table):
            return False
        if self._partition_columns(table) != list(partition_by):
            raise ValueError(
                f"table {self.full_name(table)} is not partitioned by {list(partition_by)}"
            )
        return True

    def _replace(self, table: str, df: DataFrame, layout: Layout) -> None:
        """Write the new files to a staging directory, then swap them into the table directory."""
        if self.table_format not in FILE_FORMATS or not self._is_committed(table):
            self._save(table, df, layout)
            return
        staging_table = f"{table}{STAGING_SUFFIX}"
        self._save(staging_table, df, layout)
        self.spark.sql(f"DROP TABLE {self.full_name(staging_table)}")
        self._save(
            table,
            _empty_like(df),
            lambda writer: layout(writer).options(**NO_COMMIT_MARKER_OPTIONS),
        )
        staging_dir = self.folder(staging_table)
        target_dir = self.folder(table)
        # Move the commit marker last, so that later sessions never mistake an interrupted swap for a complete table.
        for name in sorted(
            staging_dir.names(), key=lambda name: name in COMMIT_MARKERS
        ):
            staging_dir.hand_over(name, target_dir)
        self._find_partitions(table)

    def _save(self, table: str, df: DataFrame, layout: Layout) -> None:
        """Overwrite the table in place, removing any files left by a failed write."""

        def build_writer(source_df: DataFrame) -> DataFrameWriter:
            return (
                source_df.write.format(self.table_format)
                .mode("overwrite")
                .option("path", self.path(table))
            )

        overwrite_mode = df.sparkSession.conf.get(
            "spark.sql.sources.partitionOverwriteMode"
        )
        if overwrite_mode.lower() == "dynamic" and self.table_format in FILE_FORMATS:
            # Truncate first: a dynamic overwrite would keep existing partitions that are absent from `df`.
            build_writer(_empty_like(df)).options(
                **NO_COMMIT_MARKER_OPTIONS
            ).saveAsTable(self.full_name(table))
        layout(build_writer(df)).saveAsTable(self.full_name(table))

    def _is_committed(self, table: str) -> bool:
        return any(map(self.folder(table).holds, COMMIT_MARKERS))

    def _find_partitions(self, table: str) -> None:
        if self._partition_columns(table):
            self.spark.catalog.recoverPartitions(self.full_name(table))
        self.spark.catalog.refreshTable(self.full_name(table))

    def _partition_columns(self, table: str) -> list[str]:
        col_names = [
            row.col_name
            for row in self.spark.sql(f"DESCRIBE {self.full_name(table)}").collect()
        ]
        return (
            col_names[col_names.index("# col_name") + 1 :]
            if "# col_name" in col_names
            else []
        )

    def _register_stored(self, table: str) -> bool:
        """Re-register a committed table directory in a session-scoped catalog. Return whether it was registered."""
        if not self._is_committed(table):
            return False
        table_dir = self.folder(table)
        if table_dir.holds(SCHEMA_FILE_NAME):
            metadata = json.loads(table_dir.read_note(SCHEMA_FILE_NAME))
            self.spark.sql(
                f"""CREATE TABLE {self.full_name(table)} ({StructType.fromJson(metadata["schema"]).toDDL()})
                USING {self.table_format} PARTITIONED BY ({", ".join(map(quoted, metadata["partition_by"]))})
                LOCATION :path""",
                {"path": self.path(table)},
            )
        elif any(not name.startswith(("_", ".")) for name in table_dir.names()):
            self.spark.catalog.createTable(
                self.full_name(table), self.path(table), self.table_format
            )
        else:
            return False
        self._find_partitions(table)
        return True


def _empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same columns as `df`, without reading any data."""
    return df.sparkSession.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in df.schema)
    )
