"""Test table writes, overwrites and merges."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from cartable.sources import compaction
from cartable.sources.keyed_table import KeyedTable
from cartable.sources.lakehouse import (
    DATABASE_SETTING,
    FORMAT_SETTING,
    LOCATION_SETTING,
    Lakehouse,
)
from cartable.sources.layout import ClusteredTable
from cartable.sources.scratch import cached, materialise, get_scratch_dir
from tests.support import assert_same_rows, data_files, executed_plan


@pytest.fixture
def years(spark):
    return spark.range(4).select(
        "id", (col("id") % 2 + 2020).cast("int").alias("annee")
    )


def test_materialise_writes_to_checkpoint_dir(spark, years):
    materialised_df = materialise(years)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )
    assert_same_rows(materialised_df, years)


def test_cached_unpersists_on_exception(years):
    with pytest.raises(InterruptedError), cached(years):
        assert years.storageLevel.useDisk
        raise InterruptedError
    assert not years.storageLevel.useDisk


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(
        get_scratch_dir(make_stub_session("local[2]")).removeprefix("file:")
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_stub_session("yarn"))


def test_database_and_format_come_from_session_config(
    spark, configure, tmp_path, years
):
    configure(
        {
            DATABASE_SETTING: "named",
            LOCATION_SETTING: str(tmp_path),
            FORMAT_SETTING: "orc",
        }
    )
    Lakehouse.of_session(spark).overwrite("years", years)
    assert_same_rows(
        spark.table("named.years"), spark.read.orc(str(tmp_path / "years"))
    )


def test_location_defaults_to_catalog_warehouse(spark, years):
    assert_same_rows(
        Lakehouse.open(spark, "in_warehouse").publish("years", years), years
    )


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_overwrite_replaces_schema_and_all_partitions(
    configure, lakehouse, years, session_mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": session_mode})
    lakehouse.overwrite("t", years, ["annee"])
    lakehouse.overwrite(
        "t",
        years.filter("id = 0").select(lit("new").alias("label"), "annee"),
        ["annee"],
    )
    assert_same_rows(lakehouse.read("t"), [("new", 2020)])


def test_replace_partitions_preserves_other_partitions(lakehouse, years):
    lakehouse.overwrite("t", years, ["annee"])
    other_files = {
        path for path in data_files(lakehouse, "t") if path.parent.name == "annee=2021"
    }
    lakehouse.replace_partitions(
        "t", years.filter("id = 0").select("annee", "id"), ["annee"]
    )
    assert_same_rows(lakehouse.read("t"), [(0, 2020), (1, 2021), (3, 2021)])
    assert other_files and other_files < data_files(lakehouse, "t")


def test_new_catalog_discovers_only_committed_tables(spark, lakehouse, years):
    lakehouse.overwrite("whole", years, ["annee"])
    years.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(lakehouse.path("unfinished"))
    reopened = Lakehouse.open(spark, f"{lakehouse.database}_again", lakehouse.location)
    assert_same_rows(reopened.read("whole"), years)
    with pytest.raises(LookupError):
        reopened.read("unfinished")


def test_new_catalog_discovers_empty_partitioned_table(spark, lakehouse, years):
    lakehouse.overwrite("t", years.limit(0), ["annee"])
    reopened = Lakehouse.open(spark, f"{lakehouse.database}_again", lakehouse.location)
    assert reopened.read("t").dtypes == years.dtypes
    reopened.replace_partitions("t", years, ["annee"])
    assert_same_rows(reopened.read("t"), years)


def test_clustered_table_writes_sorted_files_with_one_partition_value_each(
    spark, lakehouse
):
    zones = ["", " ", "É", "é", "a/b=c", "x" * 1000, None]
    rows = [
        (zone, town, number) for number in (3, 1, 2) for town in "ba" for zone in zones
    ]
    table = ClusteredTable("t", "zone", ("town", "number"))
    table.overwrite(
        lakehouse, spark.createDataFrame(rows, "zone string, town string, number int")
    )
    rows_by_file = {
        path: [tuple(row.values()) for row in pq.ParquetFile(path).read().to_pylist()]
        for path in data_files(lakehouse, "t")
    }
    assert all(
        len({row[0] for row in file_rows}) == 1 and file_rows == sorted(file_rows)
        for file_rows in rows_by_file.values()
    )
    assert_same_rows(
        [row for file_rows in rows_by_file.values() for row in file_rows], rows
    )

    # Corrupt the other partitions' files so the read succeeds only if partition pruning skips them.
    for path, file_rows in rows_by_file.items():
        if file_rows[0][0] not in ("", None):
            path.write_bytes(b"not a data file")
    for zone in ("", None):
        assert_same_rows(
            table.read_value(lakehouse, zone), [row for row in rows if row[0] == zone]
        )


def test_merge_preserves_base_files_and_compaction_rewrites_only_affected_buckets(
    spark, lakehouse
):
    table = KeyedTable(
        lakehouse, "t", key=("id",), precedence=("version",), split_by=(), buckets=8
    )
    table.overwrite(spark.range(100).withColumn("version", lit(1)))
    original_files = data_files(lakehouse, "t")
    expected = [(n, 3 if n == 7 else 1) for n in range(100)]
    table.merge(spark.createDataFrame([(7, 0), (7, 3), (7, 2)], "id long, version int"))
    assert_same_rows(table.read().select("id", "version"), expected)
    assert original_files == data_files(lakehouse, "t")
    table.fold()
    assert_same_rows(lakehouse.read("t").select("id", "version"), expected)
    assert len(original_files - data_files(lakehouse, "t")) == 1


def test_small_merges_keep_file_count_bounded(spark, lakehouse, monkeypatch):
    monkeypatch.setattr(compaction, "CROWDED", 3)
    table = KeyedTable(lakehouse, "t", ("id",), ("version",), (), buckets=2)
    for version in range(8):
        table.merge(
            spark.range(version, version + 2, numPartitions=1).withColumn(
                "version", lit(version)
            )
        )
        assert (
            len(data_files(lakehouse, "t") | data_files(lakehouse, table.waiting_name))
            <= 5
        )
    assert_same_rows(
        table.read().select("id", "version"), [(n, min(n, 7)) for n in range(9)]
    )


@pytest.mark.parametrize("partition_by", [[], ["annee"]])
def test_failed_overwrite_preserves_table_and_retry_leaves_no_orphan_files(
    spark, lakehouse, years, partition_by
):
    lakehouse.overwrite("t", years, partition_by)
    with pytest.raises(PySparkException):
        lakehouse.overwrite(
            "t",
            years.withColumn("id", expr("if(id = 3, raise_error('fault'), id)")),
            partition_by,
        )
    for instance in (
        lakehouse,
        Lakehouse.open(spark, f"{lakehouse.database}_again", lakehouse.location),
    ):
        assert_same_rows(instance.read("t"), years)
    lakehouse.overwrite("t", years.filter("id = 0"), partition_by)
    for instance in (
        lakehouse,
        Lakehouse.open(spark, f"{lakehouse.database}_later", lakehouse.location),
    ):
        assert_same_rows(instance.read("t"), [(0, 2020)])
    assert data_files(lakehouse, "") == data_files(lakehouse, "t")


def test_overwriting_bucketed_table_preserves_bucketing(lakehouse, years):
    for df in (years, years.filter("id < 2")):
        lakehouse.overwrite_bucketed("t", df, ["id"], 4)
    counts_df = lakehouse.read("t").groupBy("id").count()
    assert_same_rows(counts_df, [(0, 1), (1, 1)])
    assert "Exchange" not in executed_plan(counts_df)


def test_append_does_not_commit_temporary_files_from_killed_application(
    lakehouse, years
):
    lakehouse.append("t", years)
    years.write.parquet(
        lakehouse.path("t/_temporary/0/task_202401010000000000_0001_m_000000")
    )
    lakehouse.append("t", years)
    assert lakehouse.read("t").count() == 8


def test_failed_compaction_does_not_lose_or_duplicate_rows(
    lakehouse, years, monkeypatch
):
    for _ in range(2):
        lakehouse.append("t", years, ["annee"])
    failing_df = lakehouse.read("t").withColumn(
        "id", expr("if(id = 3, raise_error('fault'), id)")
    )
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(Lakehouse, "read", lambda *_: failing_df)
        compaction.compact(lakehouse, "t", "annee", ["id"])
    assert_same_rows(lakehouse.read("t"), years.union(years))
    compaction.compact(lakehouse, "t", "annee", ["id"])
    assert_same_rows(lakehouse.read("t"), years.union(years))
    assert len(data_files(lakehouse, "t")) == 2


def test_merge_rejects_mismatched_bucket_count(spark, lakehouse):
    df = spark.range(10).withColumn("version", lit(1))
    KeyedTable(lakehouse, "t", ("id",), ("version",), (), buckets=2).merge(df)
    with pytest.raises(ValueError, match="bucket_of_3"):
        KeyedTable(lakehouse, "t", ("id",), ("version",), (), buckets=3).merge(df)
