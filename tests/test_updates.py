"""Tests for applying deliveries, merging the change feed and publishing the keyed star schema."""

import pytest
from pyspark.sql.functions import col

from cartable.analysis.territory import filter_by_study_area
from cartable.catalogue import JOBS
from cartable.plans import keyed_star
from cartable.plans.data import SchoolData
from cartable.plans.gold import DIMENSIONS, GOLD_TABLES, INDEX_MART_TABLE, enrich
from cartable.plans.silver import SILVER_TABLE, read_silver
from cartable.plans.stored_records import STORED_RECORDS_SETTING
from cartable.sources.datasets import IPS_FEED_SCHEMA
from cartable.sources.versions import StaleTableError
from cartable.updates import feed, reissue
from tests.made_up import (
    make_delivery_lines,
    enrolment_row,
    index_row,
    make_message,
    write_tables,
)
from tests.support import assert_same_rows, data_files


@pytest.fixture
def data_of(spark, tmp_path_factory):
    return lambda **tables: SchoolData.from_folder(
        spark, write_tables(tmp_path_factory.mktemp("data"), **tables)
    )


def test_delivery_overwrites_only_its_partitions_and_is_idempotent(lakehouse, data_of):
    existing_rows = [
        index_row(rentree_scolaire=year, uai="old")
        for year in ("2022-2023", "2023-2024", "2023/2024", "")
    ]
    data_of(ips_ecole=existing_rows, ips_college=existing_rows[1:2]).store_silver(
        lakehouse
    )
    delivery_data = data_of(
        delivery_lines=make_delivery_lines(
            index_row(rentree_scolaire="2023-2024", uai="new")
        )
    )
    files_before = data_files(lakehouse, SILVER_TABLE)
    for _ in range(2):
        reissue.apply_delivery(
            lakehouse, delivery_data.table("delivery_lines"), delivery_data.enrolment
        )
    expected = [("ecole", year, "old") for year in ("2022-2023", "2023/2024", "")]
    expected += [("ecole", "2023-2024", "new"), ("college", "2023-2024", "old")]
    assert_same_rows(
        lakehouse.read(SILVER_TABLE).select("niveau", "rentree_scolaire", "uai"),
        expected,
    )
    assert len(files_before - data_files(lakehouse, SILVER_TABLE)) == 1


def test_deliveries_accumulate_until_full_refresh(spark, in_one_database, tmp_path):
    def run_delivery_jobs(year, **job_params):
        delivery_lines = make_delivery_lines(index_row(rentree_scolaire=year))
        yearly_rows = [index_row(rentree_scolaire="2020")]
        data_dir = write_tables(
            tmp_path / year, ips_ecole=yearly_rows, delivery_lines=delivery_lines
        )
        silver_df = JOBS["silver_replace_years"](spark, data_dir, **job_params)
        assert (
            JOBS["delivery_mart_refresh"](spark, data_dir, **job_params)
            .first()
            .nombre_ecoles
            == silver_df.count()
        )
        return sorted(row.rentree_scolaire for row in silver_df.collect())

    assert run_delivery_jobs("2021") == ["2020", "2021"]
    assert run_delivery_jobs("2022") == ["2020", "2021", "2022"]
    assert run_delivery_jobs("2023", afresh=True) == ["2020", "2023"]


def test_feed_upsert_resumes_from_stored_records(spark, in_one_database, tmp_path):
    first_inputs = {
        "ips_ecole": [index_row(uai="deleted")],
        "ips_feed": [make_message(1, 5, "delete", uai="deleted")],
    }
    JOBS["feed_upsert"](spark, write_tables(tmp_path / "first", **first_inputs))
    later_inputs = first_inputs | {
        "ips_feed": [make_message(2, 1, uai="deleted"), make_message(3, 6, uai="new")]
    }
    assert_same_rows(
        JOBS["feed_upsert"](
            spark, write_tables(tmp_path / "later", **later_inputs)
        ).select("uai"),
        [("new",)],
    )


def test_mart_refresh_excludes_overwritten_rows(lakehouse, data_of):
    existing_rows = [
        index_row(rentree_scolaire="2022", ips="100"),
        index_row(rentree_scolaire="2023", ips="180"),
    ]
    data_of(
        ips_ecole=[*existing_rows, existing_rows[1] | {"academie": "TAVE"}]
    ).store_silver(lakehouse)
    delivery_lines = make_delivery_lines(index_row(rentree_scolaire="2023", ips="70"))
    delivery_data = data_of(
        delivery_lines=delivery_lines, effectifs_ecole=[enrolment_row()] * 2
    )
    for _ in range(2):
        reissue.apply_delivery(
            lakehouse,
            delivery_data.table("delivery_lines"),
            delivery_data.enrolment,
            [INDEX_MART_TABLE],
        )
        assert_same_rows(
            lakehouse.read(INDEX_MART_TABLE), [("ORVÈNE", 80.0, 70.0, 100.0, 3)]
        )


def test_delivery_after_rebuild_uses_no_stale_data(
    spark, lakehouse, in_one_database, tmp_path
):
    def build_and_apply_delivery(build_name, stored_years, delivered_year):
        yearly_rows = [
            index_row(rentree_scolaire=year, academie=build_name)
            for year in stored_years
        ]
        delivery_lines = make_delivery_lines(
            index_row(
                rentree_scolaire=delivered_year, academie=f"delivered {build_name}"
            )
        )
        data_dir = write_tables(
            tmp_path / build_name, ips_ecole=yearly_rows, delivery_lines=delivery_lines
        )
        JOBS["gold_build"](spark, data_dir)
        unaffected_files = {
            path
            for path in data_files(lakehouse, SILVER_TABLE)
            if f"={delivered_year}_" not in str(path)
        }
        JOBS["silver_replace_years"](spark, data_dir)
        assert unaffected_files and unaffected_files < data_files(
            lakehouse, SILVER_TABLE
        )

    build_and_apply_delivery("first", ["2018"], "2019")
    build_and_apply_delivery("second", ["2020", "2021"], "2021")
    silver_df = read_silver(lakehouse)
    assert_same_rows(
        silver_df.select("rentree_scolaire", "academie"),
        [("2020", "second"), ("2021", "delivered second")],
    )
    for table, build_table in GOLD_TABLES.items():
        assert_same_rows(lakehouse.read(table), build_table(silver_df))


def test_stale_records_are_rebuilt_or_rejected(
    spark, configure, in_one_database, tmp_path
):
    old_dir, new_dir = (
        write_tables(
            tmp_path / uai,
            ips_ecole=[index_row(uai=uai)],
            ips_feed=[make_message(1, 1, uai="sent")],
        )
        for uai in ("old", "newer")
    )
    JOBS["feed_upsert"](spark, old_dir)
    assert_same_rows(
        JOBS["feed_upsert"](spark, new_dir).select("uai"), [("newer",), ("sent",)]
    )
    with pytest.raises(ValueError, match="at least one batch"):
        JOBS["feed_upsert"](spark, new_dir, batches=0)
    JOBS["silver_bucketed_records"](spark, old_dir)
    configure({STORED_RECORDS_SETTING: "true"})
    with pytest.raises(StaleTableError):
        JOBS["dedup_school_years"](spark, new_dir)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_merge_is_order_independent_and_idempotent(spark, lakehouse, data_of, order):
    batches = [
        [
            make_message(1, 1, uai="deleted"),
            make_message(2, 1, "delete", uai="back"),
            make_message(3, 5, uai="tied", effectifs="3"),
        ],
        [
            make_message(4, 2, "delete", uai="deleted"),
            make_message(5, 5, uai="tied", effectifs="5"),
            make_message(6, None, "delete", uai="kept"),
        ],
        [
            make_message(7, 3, uai="back", ips="70"),
            make_message(8, 9, uai="kept", ips="NS"),
            make_message(9, 9, "delete", uai="never there"),
        ],
    ]
    table = feed.record_table(lakehouse, "records", buckets=2)
    baseline_data = data_of(
        ips_ecole=[index_row(uai=uai) for uai in ("deleted", "back", "kept")]
    )
    table.overwrite(feed.to_baseline_upserts(baseline_data.school_years()))
    for batch_index in order:
        table.merge(
            feed.filter_usable_changes(
                spark.createDataFrame(batches[batch_index], IPS_FEED_SCHEMA)
            )
        )
    records_df = feed.current_records(table.read()).select(
        "uai", "effectifs", "categorie_ips", "message_id"
    )
    assert_same_rows(
        records_df,
        [
            ("back", 100, "Faible", 7),
            ("kept", 100, "Moyen", None),
            ("tied", 5, "Moyen", 5),
        ],
    )


def test_corrupt_payloads_are_quarantined_unchanged(spark, lakehouse):
    # Simulate corruption with a truncated payload and a null payload.
    messages = [
        make_message(1, 1),
        *[make_message(2, 1) | {"payload": ' {"ips": 9'}] * 2,
        make_message(3, 1) | {"payload": None},
    ]
    feed.ingest_messages(lakehouse, spark.createDataFrame(messages, IPS_FEED_SCHEMA))
    assert_same_rows(
        lakehouse.read(feed.RECORDS_TABLE).select("message_id", "ips_indice"),
        [(1, 100.0)],
    )
    quarantined_df = lakehouse.read(feed.QUARANTINE_TABLE).select(
        "message_id", "payload"
    )
    assert_same_rows(quarantined_df, [(2, ' {"ips": 9'), (3, None)])


def test_surrogate_keys_map_one_to_one_to_dimension_members(
    spark, configure, lakehouse, awkward_data
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    keyed_star.publish_keyed_star(
        lakehouse, enrich(SchoolData.from_folder(spark, awkward_data).silver)
    )
    assert lakehouse.read(keyed_star.FACT_TABLE).columns == [
        *keyed_star.KEYS,
        *keyed_star.MEASURES,
    ]
    rows = keyed_star.read_keyed_star(lakehouse).collect()
    for dimension in DIMENSIONS:
        pairs = {
            (row[dimension.key], tuple(row[column] for column in dimension.columns))
            for row in rows
        }
        keys, members = map(set, zip(*pairs))
        assert None not in keys and len(keys) == len(members) == len(pairs)


def test_study_area_filter_applies_inclusions_and_exclusions(spark, awkward_data):
    data = SchoolData.from_folder(spark, awkward_data)
    is_included = (col("academie") == "ORVÈNE") | (col("departement") == "VALÉON")
    expected_df = data.complete_index.filter(
        is_included & (col("departement") != "MARNY")
    )
    assert_same_rows(
        filter_by_study_area(data.complete_index, data.table("zone_lists"), "north"),
        expected_df,
    )
