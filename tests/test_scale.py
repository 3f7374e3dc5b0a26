"""Test that physical plans scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, lit, md5, when

from cartable.catalogue import JOBS
from cartable.definitions import render_definition
from cartable.operators.copies import expand_copies
from cartable.operators.grid import salted_join
from cartable.operators.joins import lookup_join, prefilter_by_keys
from cartable.plans.data import SchoolData
from cartable.plans.gold import ips_by_academie
from cartable.plans.stored_records import INDEX_RECORDS_TABLE, STORED_RECORDS_SETTING
from cartable.session import get_shuffle_partitions
from cartable.sources.layout import ClusteredTable
from cartable.updates.delivery import parse_valid_lines
from tests.made_up import enrolment_row, index_row, write_tables
from tests.support import (
    assert_matches_sql,
    data_files,
    executed_plan,
    largest_partition_share,
)

# Lower the thresholds so Spark plans a few thousand rows as it would terabytes.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

# The full sample tables exceed this broadcast threshold, but fit once pruned or aggregated.
LOW_BROADCAST_THRESHOLD_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "30k"}


def columns_read(plan: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return {name for columns in scans for name in re.findall(r"(\w+)#", columns)}


def test_lookup_join_against_aggregate_splits_skewed_key(spark, configure):
    configure(LARGE_TABLE_SETTINGS)
    df = spark.range(0, 100_000, numPartitions=16).withColumn(
        "key", expr("if(id < 90000, 0, id)")
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], "left")
    assert "skew=true" in executed_plan(
        joined_df.groupBy("key").agg(F.sum("count"), F.sum("id"))
    )


def test_silver_splits_skewed_index_key(spark, configure):
    configure(LARGE_TABLE_SETTINGS | {"spark.sql.shuffle.partitions": 32})
    skewed_commune = when(col("id") % 3 == 0, "CAPITAL").otherwise(
        col("id").cast("string")
    )
    varying_cols = {
        "uai": md5(col("id").cast("string")),
        "nom_commune": skewed_commune,
        "patronyme": skewed_commune,
    }
    constant_cols = {
        name: lit(value) for name, value in (enrolment_row() | index_row()).items()
    }

    def make_table(name):
        return spark.range(
            0, 60_000 if name.startswith("ips") else 6, numPartitions=8
        ).withColumns(constant_cols | varying_cols)

    silver_df = SchoolData(make_table).silver_rows
    summary_df = silver_df.agg(count("*"), F.sum(length("uai")))
    assert "skew=true" in executed_plan(summary_df)
    assert summary_df.collect()[0][0] == 2 * (40_000 + 20_000 * 2)


@pytest.mark.parametrize("key", ["hot", None])
def test_salted_full_outer_join_distributes_duplicate_rows(spark, configure, key):
    configure(LARGE_TABLE_SETTINGS)
    # Constant folding would eliminate a plain literal along with the join condition.
    duplicates_df = spark.range(0, 640, numPartitions=32).select(
        when(col("id") < 0, "other").otherwise(key).alias("key")
    )
    assert (
        largest_partition_share(
            salted_join(
                duplicates_df, duplicates_df, ["key"], "full_outer", rows_per_slice=50
            )
        )
        < 0.35
    )


def test_high_fanout_join_of_small_inputs_is_not_coalesced_into_one_partition(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        ips_ecole=[index_row()] * 5_000,
        effectifs_ecole=[enrolment_row()] * 5_000,
    )
    joined_df = JOBS["reconcile_ecole_outer"](spark, data_dir)
    assert joined_df.count() == 25_000_000
    assert largest_partition_share(joined_df) < 0.3


@pytest.mark.parametrize("rows_a_side", [249, 999, 1_001])
def test_salted_join_distributes_many_keys_regardless_of_rows_per_key(
    spark, rows_a_side
):
    df = spark.range(0, 40 * rows_a_side, numPartitions=1).select(
        (col("id") % 40).alias("key"), "id"
    )
    joined_df = salted_join(df, df.toDF("key", "other"), ["key"], "full_outer")
    assert joined_df.count() == 40 * rows_a_side**2
    assert largest_partition_share(joined_df) < 0.3


def test_prefilter_by_keys_splits_skewed_key(spark, configure):
    configure(LARGE_TABLE_SETTINGS)
    df = spark.range(0, 100_000, numPartitions=16).withColumn(
        "key", expr("if(id < 90000, 0, id)")
    )
    summary_df = prefilter_by_keys(df, df.where("id % 2 = 0"), ["key"]).agg(
        count("*"), F.max("id")
    )
    assert "skew=true" in executed_plan(summary_df)
    assert summary_df.collect()[0] == (95_000, 99_998)


@pytest.mark.parametrize("settings", [{}, LOW_BROADCAST_THRESHOLD_SETTINGS])
def test_silver_reads_each_index_table_once(spark, configure, sample_data, settings):
    configure(settings)
    plan = executed_plan(SchoolData.from_folder(spark, sample_data).silver_rows)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sum("code_insee" in columns for columns in scans) == 2


def test_silver_distributes_high_fanout_row_across_partitions(spark, tmp_path):
    index_rows = [index_row(), index_row(nom_commune="MARNY")]
    data_dir = write_tables(
        tmp_path, ips_ecole=index_rows, effectifs_ecole=[enrolment_row()] * 5_000
    )
    silver_df = SchoolData.from_folder(spark, data_dir).silver_rows
    assert silver_df.count() == 5_001
    assert largest_partition_share(silver_df) < 0.3


def test_expand_copies_distributes_single_row_across_partitions(spark):
    expanded_df = expand_copies(
        spark.range(1).withColumn("copies", lit(1_000_003).cast("long"))
    )
    assert expanded_df.count() == 1_000_003
    assert largest_partition_share(expanded_df) < 0.2


def test_clustered_table_writes_large_partition_with_multiple_tasks(
    spark, configure, lakehouse
):
    configure(LARGE_TABLE_SETTINGS)
    df = spark.range(0, 100_000, numPartitions=8).withColumns(
        {"zone": lit("one"), "town": lit("one")}
    )
    ClusteredTable("clustered", "zone", ("town", "id")).overwrite(lakehouse, df)
    assert len(data_files(lakehouse, "clustered")) > 4


def test_mart_reads_only_enrolment_join_key_and_does_not_explode_rows(
    spark, sample_data
):
    data = SchoolData.from_folder(spark, sample_data)
    plan = executed_plan(ips_by_academie(data.silver))
    index_columns = {*data.table("ips_ecole").columns, "nom_etablissment"}
    assert columns_read(plan) - index_columns == {
        "denomination_principale",
        "patronyme",
    }
    assert "IsNotNull(academie)" in plan
    assert "Generate" not in plan and "FullOuter" not in plan


def test_record_join_prunes_columns_and_reuses_partitioning(
    spark, configure, sample_data
):
    configure(LARGE_TABLE_SETTINGS)
    plan = executed_plan(JOBS["class_size_by_band"](spark, sample_data))
    assert not columns_read(plan) & {
        "eleves_cp",
        "patronyme",
        "commune",
        "nom_etablissment",
    }
    assert plan.count("Exchange hashpartitioning") == 3


def test_bucketed_records_join_without_shuffle(
    spark, configure, lakehouse, in_one_database, awkward_data
):
    configure(LARGE_TABLE_SETTINGS | {STORED_RECORDS_SETTING: "true"})
    JOBS["silver_bucketed_records"](spark, awkward_data)
    assert len(data_files(lakehouse, INDEX_RECORDS_TABLE)) == get_shuffle_partitions(
        spark
    )
    assert "Exchange" not in executed_plan(
        JOBS["reconcile_by_uai"](spark, awkward_data)
    )
    for job in (
        "reconcile_by_uai",
        "dedup_school_years",
        "dedup_enrolment",
        "class_changes_by_band",
    ):
        assert_matches_sql(
            JOBS[job](spark, awkward_data), render_definition(job), awkward_data
        )


def test_cohort_progression_scans_each_source_once(spark, configure, sample_data):
    configure(LARGE_TABLE_SETTINGS)
    assert (
        executed_plan(JOBS["cohort_progression"](spark, sample_data)).count("FileScan")
        == 4
    )


def test_silver_trend_shuffles_only_partial_aggregates(spark, configure, sample_data):
    configure(LOW_BROADCAST_THRESHOLD_SETTINGS)
    plan = executed_plan(JOBS["pupils_ips_trend"](spark, sample_data))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["academie"]
    assert plan.count("FileScan") == 3


def test_delivery_lines_are_parsed_without_shuffle(spark, configure, sample_data):
    configure(LOW_BROADCAST_THRESHOLD_SETTINGS)
    lines_df = SchoolData.from_folder(spark, sample_data).table("delivery_lines")
    assert "Exchange hashpartitioning" not in executed_plan(parse_valid_lines(lines_df))


def test_top_ten_limit_is_applied_before_shuffle(spark, sample_data):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(JOBS["lowest_ips_schools"](spark, sample_data)),
    )


@pytest.mark.parametrize(
    "job", ["standardise_codes", "json_field_drift", "filter_zones", "gold_star_join"]
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, sample_data, job):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        executed_plan(JOBS[job](spark, sample_data)),
    )
