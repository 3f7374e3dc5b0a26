"""Test streaming jobs across restarts, redeliveries, late messages and failed batches. All messages are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cartable.plans.data import SchoolData
from cartable.plans.gold import DIM_ECOLE
from cartable.sources import compaction
from cartable.sources.datasets import (
    EFFECTIFS_FEED_SCHEMA,
    IPS_ECOLE,
    IPS_FEED_SCHEMA,
    Dataset,
)
from cartable.sources.feeds import read_file_stream
from cartable.sources.files import DelimitedFiles
from cartable.sources.lakehouse import Lakehouse
from cartable.streaming import (
    activity,
    batches,
    bronze,
    mart,
    matching,
    schools,
    silver,
)
from cartable.streaming.message_log import MessageLog
from tests.made_up import (
    FEED_START,
    enrolment_row,
    index_row,
    make_message,
    write_delimited,
    write_table,
    write_tables,
)
from tests.support import assert_same_rows, data_files

HOURS_PER_YEAR = 24 * 365


@pytest.fixture
def deliver(spark, tmp_path):
    """Write messages to a feed's directory and return the feed as a streaming DataFrame."""

    def deliver(messages, feed="ips_feed"):
        feed_dir = tmp_path / feed
        write_table(
            feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet", feed, messages
        )
        return read_file_stream(
            spark,
            str(feed_dir),
            IPS_FEED_SCHEMA if feed == "ips_feed" else EFFECTIFS_FEED_SCHEMA,
        )

    return deliver


@pytest.fixture
def run_twice(monkeypatch):
    """Run a job, fail its micro-batch just before the commit, then restart the job to replay the batch."""
    writer_cls = batches.DataStreamWriter
    original_foreach_batch = writer_cls.foreachBatch

    def failing_foreach_batch(self, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped before the commit")

        return original_foreach_batch(self, process_then_fail)

    def run_with_replay(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="before the commit"
        ):
            patch.setattr(writer_cls, "foreachBatch", failing_foreach_batch)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_replay


def report(message_id, hour, **overrides):
    return enrolment_row(**overrides) | make_message(message_id, hour)


def test_files_are_ingested_exactly_once_and_header_mismatch_fails_query(
    lakehouse, tmp_path
):
    source = DelimitedFiles(str(tmp_path))
    for name in ("a", "b"):
        write_delimited(tmp_path / f"{name}.csv", IPS_ECOLE, [index_row(uai=name)] * 2)
        bronze.ingest_files(lakehouse, IPS_ECOLE, source).awaitTermination()
    write_delimited(
        tmp_path / "c.csv", Dataset("reversed", IPS_ECOLE.fields[::-1]), [index_row()]
    )
    with pytest.raises(StreamingQueryException):
        bronze.ingest_files(lakehouse, IPS_ECOLE, source).awaitTermination()
    reopened = Lakehouse.open(
        lakehouse.spark, f"{lakehouse.database}_again", lakehouse.location
    )
    for instance in (lakehouse, reopened):
        assert_same_rows(
            instance.read("bronze_ips_ecole").select("uai"),
            [("a",), ("a",), ("b",), ("b",)],
        )


def test_messages_are_ingested_exactly_once(spark, lakehouse, deliver, run_twice):
    first_message = make_message(5, 0)
    next_year_message = make_message(2, HOURS_PER_YEAR)
    late_message = make_message(9, None) | {"payload": None}
    bronze.land_messages(
        lakehouse, deliver([first_message, first_message, next_year_message])
    ).awaitTermination()
    reopened = Lakehouse.open(spark, f"{lakehouse.database}_again", lakehouse.location)
    stream_df = deliver([first_message, late_message])
    run_twice(lambda: bronze.land_messages(reopened, stream_df))
    bronze.land_messages(
        reopened, deliver([late_message, next_year_message])
    ).awaitTermination()
    bronze_df = reopened.read(bronze.FEED_TABLE).select(*first_message)
    assert_same_rows(
        bronze_df,
        [
            tuple(message.values())
            for message in (first_message, next_year_message, late_message)
        ],
    )


def test_upserts_are_matched_or_quarantined(
    spark, lakehouse, deliver, run_twice, tmp_path
):
    data = SchoolData.from_folder(
        spark, write_tables(tmp_path / "data", effectifs_ecole=[enrolment_row()] * 2)
    )
    silver.store_match_counts(lakehouse, data.enrolment)
    valid_message = make_message(1, None, ips="79,9")
    suppressed_ips_message = make_message(2, 1, ips="NS")
    silver.clean_messages(
        lakehouse, deliver([valid_message, suppressed_ips_message])
    ).awaitTermination()
    corrupt_message = make_message(5, 2) | {"payload": "{"}
    stream_df = deliver(
        [
            valid_message,
            suppressed_ips_message,
            make_message(3, 2, "delete"),
            make_message(4, 2, nom_commune=""),
            corrupt_message,
        ]
    )
    run_twice(lambda: silver.clean_messages(lakehouse, stream_df))
    silver_df = lakehouse.read(silver.SILVER_LOG_TABLE).select(
        "message_id", "categorie_ips"
    )
    assert_same_rows(silver_df, [(1, "Faible"), (1, "Faible"), (4, "Moyen")])
    quarantined_df = lakehouse.read(silver.QUARANTINE_TABLE).select(
        "message_id", "is_valid", "payload"
    )
    assert_same_rows(
        quarantined_df, [(2, True, suppressed_ips_message["payload"]), (5, False, "{")]
    )


def test_mart_excludes_superseded_and_deleted_records(lakehouse, deliver, run_twice):
    initial_messages = [
        make_message(1, 1, uai="corrected", ips="180"),
        make_message(2, 1, uai="moved", academie="TAVE", ips="60"),
        make_message(3, 1, uai="deleted", rentree_scolaire="2019"),
    ]
    mart.follow_ips_by_academie(lakehouse, deliver(initial_messages)).awaitTermination()
    assert lakehouse.read(mart.LIVE_MART_TABLE).count() == 3
    stream_df = deliver(
        [
            make_message(4, 2, uai="corrected", ips="90"),
            make_message(5, 2, uai="moved", ips="70"),
            make_message(6, 3, "delete", uai="deleted", rentree_scolaire="2019"),
        ]
    )
    run_twice(lambda: mart.follow_ips_by_academie(lakehouse, stream_df))
    late_messages = [
        *initial_messages,
        make_message(7, 2, uai="deleted", rentree_scolaire="2019"),
    ]
    mart.follow_ips_by_academie(lakehouse, deliver(late_messages)).awaitTermination()
    assert_same_rows(
        lakehouse.read(mart.LIVE_MART_TABLE),
        [("ORVÈNE", 2020, 2, 200, 80.0, 70.0, 90.0)],
    )


def test_emptied_mart_does_not_restore_stale_totals(lakehouse, deliver):
    for messages in (
        [make_message(1, 1)],
        [make_message(2, 2, effectifs="7")],
        [make_message(3, 3, "delete")],
    ):
        mart.follow_ips_by_academie(lakehouse, deliver(messages)).awaitTermination()
    assert lakehouse.read(mart.LIVE_MART_TABLE).isEmpty()
    mart.follow_ips_by_academie(
        lakehouse, deliver([make_message(4, 4, ips="60")])
    ).awaitTermination()
    assert_same_rows(
        lakehouse.read(mart.LIVE_MART_TABLE),
        [("ORVÈNE", 2020, 1, 100, 60.0, 60.0, 60.0)],
    )


def test_new_schools_are_added_to_dimension_with_earliest_received_at(
    spark, lakehouse, deliver, run_twice
):
    seed_df = spark.createDataFrame(
        [("ECOLE PRIMAIRE", "ORVÈNE", "VALÉON", "public")], list(DIM_ECOLE.columns)
    )
    lakehouse.overwrite(schools.SEED_TABLE, seed_df)
    initial_messages = [make_message(1, 9), make_message(2, 9, nom_etablissement="")]
    schools.follow_schools(lakehouse, deliver(initial_messages)).awaitTermination()
    earliest_message = make_message(3, 1, nom_etablissement="")
    stream_df = deliver(
        [
            earliest_message,
            make_message(4, 2, "delete"),
            make_message(5, 2, nom_etablissement="INCOMPLETE", ips=None),
        ]
    )
    run_twice(lambda: schools.follow_schools(lakehouse, stream_df))
    dim_df = lakehouse.read(schools.LIVE_DIMENSION_TABLE).select(
        "nom_etablissement", "first_received_at"
    )
    assert_same_rows(
        dim_df, [("ECOLE PRIMAIRE", None), ("", earliest_message["received_at"])]
    )

    lakehouse.overwrite(schools.SEED_TABLE, seed_df.replace("ECOLE PRIMAIRE", ""))
    dim_df = lakehouse.read(schools.LIVE_DIMENSION_TABLE).select(
        "nom_etablissement", "first_received_at"
    )
    assert_same_rows(
        dim_df, [("ECOLE PRIMAIRE", initial_messages[0]["received_at"]), ("", None)]
    )


def test_small_batches_are_compacted_without_losing_or_duplicating_messages(
    spark, lakehouse, monkeypatch
):
    monkeypatch.setattr(compaction, "CROWDED", 3)
    message_log = MessageLog(lakehouse, "log", "received_at")
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6):
        batch_df = spark.createDataFrame(
            [make_message(0, 1), make_message(batch_id, 1)], IPS_FEED_SCHEMA
        )
        batches.append_batch(
            lakehouse,
            "copy",
            message_log.read_batch(batch_id, message_log.admit(batch_df, batch_id)),
            batch_id,
        )
        assert (
            len(data_files(lakehouse, "log")) < 3
            and len(data_files(lakehouse, "copy")) < 3
        )
    for table in ("log", "copy"):
        assert_same_rows(
            lakehouse.read(table).select("message_id", batches.BATCH_ID_COLUMN),
            [(n, n) for n in range(7)],
        )


def test_replayed_batch_updates_mart_when_latest_changes_are_compacted(
    lakehouse, deliver, run_twice, monkeypatch
):
    monkeypatch.setattr(compaction, "CROWDED", 2)
    mart.follow_ips_by_academie(
        lakehouse, deliver([make_message(1, 1, ips="180")])
    ).awaitTermination()
    stream_df = deliver([make_message(2, 2, ips="60")])
    run_twice(lambda: mart.follow_ips_by_academie(lakehouse, stream_df))
    assert lakehouse.read(mart.LATEST_CHANGES_TABLE).count() == 1
    assert_same_rows(
        lakehouse.read(mart.LIVE_MART_TABLE),
        [("ORVÈNE", 2020, 1, 100, 60.0, 60.0, 60.0)],
    )


def test_late_message_updates_totals_for_its_event_date(lakehouse, deliver, run_twice):
    boundary_message = make_message(1, 23.5) | {
        "received_at": FEED_START + timedelta(hours=24.5)
    }
    initial_messages = [
        boundary_message,
        make_message(2, HOURS_PER_YEAR),
        make_message(3, None),
    ]
    activity.follow_activity(lakehouse, deliver(initial_messages)).awaitTermination()
    late_message = make_message(4, 1, "delete") | {
        "payload": "[]",
        "received_at": FEED_START + timedelta(hours=1 + 2 * HOURS_PER_YEAR),
    }
    stream_df = deliver([boundary_message, late_message])
    run_twice(lambda: activity.follow_activity(lakehouse, stream_df))
    expected = [
        ("ips_ecole", date(2024, 10, 24), 2, 1, 1, 1, 2 * HOURS_PER_YEAR * 3600.0),
        ("ips_ecole", date(2025, 10, 24), 1, 0, 0, 0, 2.0),
    ]
    assert_same_rows(lakehouse.read(activity.ACTIVITY_TABLE), expected)


def test_daily_totals_persist_across_batch_without_new_messages(lakehouse, deliver):
    for messages in (
        [make_message(1, None)],
        [make_message(2, 1)],
        [make_message(2, 1)],
        [make_message(3, 2)],
    ):
        activity.follow_activity(lakehouse, deliver(messages)).awaitTermination()
    assert_same_rows(
        lakehouse.read(activity.ACTIVITY_TABLE),
        [("ips_ecole", date(2024, 10, 24), 2, 0, 0, 0, 2.0)],
    )


def test_stream_join_emits_each_pair_once_when_either_side_is_late(
    lakehouse, deliver, run_twice
):
    index_messages = [make_message(1, 100), make_message(2, HOURS_PER_YEAR)]
    enrolment_messages = [
        report(1, 28),
        report(2, 27.999),
        report(3, 500),
        report(4, 100, rentree_scolaire=2021),
    ]
    matching.match_feeds(
        lakehouse,
        deliver(index_messages),
        deliver(enrolment_messages, "effectifs_feed"),
    ).awaitTermination()
    streams = (
        deliver([*index_messages, make_message(3, 440)]),
        deliver(
            [
                *enrolment_messages,
                report(5, 172),
                report(6, 172.001),
                report(7, None),
                report(8, 441),
            ],
            "effectifs_feed",
        ),
    )
    run_twice(lambda: matching.match_feeds(lakehouse, *streams))
    pairs_df = lakehouse.read(matching.PAIRS_TABLE).select(
        "ips_message_id", "effectifs_message_id"
    )
    assert_same_rows(pairs_df, [(1, 1), (1, 5), (3, 3), (3, 8)])


def test_stream_join_handles_extreme_event_times(lakehouse, deliver):
    event_times = {1: datetime.min, 2: datetime.max}
    index_messages = [
        make_message(message_id, 0) | {"emitted_at": event_time}
        for message_id, event_time in event_times.items()
    ]
    enrolment_messages = [
        report(message_id, 0) | {"emitted_at": event_time}
        for message_id, event_time in event_times.items()
    ]
    matching.match_feeds(
        lakehouse,
        deliver(index_messages),
        deliver(enrolment_messages, "effectifs_feed"),
    ).awaitTermination()
    pairs_df = lakehouse.read(matching.PAIRS_TABLE).select(
        "ips_message_id", "effectifs_message_id"
    )
    assert_same_rows(pairs_df, [(1, 1), (2, 2)])
