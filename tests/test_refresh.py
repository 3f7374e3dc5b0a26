"""End-to-end refresh tests, from source files to the thirteen lakehouse tables."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from cartable.operators.star import IntegrityError
from cartable.plans.bronze import load_bronze, profile_bronze
from cartable.plans.data import SchoolData
from cartable.plans.gold import check_star_integrity
from cartable.plans.journal import RunJournal
from cartable.plans.refresh import LAYERS, profile_lakehouse, refresh
from cartable.sources.datasets import (
    EFFECTIFS_COLLEGE,
    EFFECTIFS_ECOLE,
    IPS_COLLEGE,
    IPS_ECOLE,
)
from cartable.sources.files import DelimitedFiles, HeaderError
from cartable.sources.lakehouse import Lakehouse
from cartable.sources.versions import matches_source_version
from tests.made_up import enrolment_row, index_row, write_delimited
from tests.support import assert_same_rows, data_files

SOURCE_ROWS = {
    IPS_ECOLE: [
        index_row(uai="matched twice", ips="70,0"),
        index_row(
            uai="unmatched", nom_etablissement="ECOLE DU PRÉ", effectifs="30", ips="130"
        ),
        index_row(uai="withheld", ips="NS"),
        index_row(uai="no commune", nom_commune=""),
    ],
    IPS_COLLEGE: [
        index_row(
            uai="matched without its name", academie="TAVE", nom_etablissement="COLLEGE"
        )
    ],
    EFFECTIFS_ECOLE: [
        enrolment_row(),
        enrolment_row(rentree_scolaire=2021),
        enrolment_row(patronyme=None),
    ],
    EFFECTIFS_COLLEGE: [enrolment_row()] * 3,
}
EXPECTED_PROFILE = [
    ("bronze_ips_ecole", "bronze", 4, 4, None),
    ("bronze_ips_college", "bronze", 1, 1, None),
    ("bronze_effectifs_ecole", "bronze", 3, 3, None),
    ("bronze_effectifs_college", "bronze", 3, 1, None),
    ("final_silver", "silver", 6, 3, 530),
    ("gold_ips_by_academie", "gold", 2, 2, None),
    ("gold_effectifs_by_region", "gold", 2, 2, 530),
    ("gold_enriched_schools", "gold", 6, 3, 530),
    ("gold_dim_ecole", "gold", 3, 3, None),
    ("gold_dim_ips", "gold", 3, 3, None),
    ("gold_dim_geo", "gold", 1, 1, None),
    ("gold_dim_date", "gold", 1, 1, None),
    ("gold_fait_effectifs", "gold", 6, 3, 530),
]


class FailingFactLakehouse(Lakehouse):
    """Lakehouse that simulates a partial write by failing after one row of the fact table."""

    def overwrite(self, table, df, partition_by=()):
        should_fail = table == "gold_fait_effectifs"
        super().overwrite(table, df.limit(1) if should_fail else df, partition_by)
        if should_fail:
            raise InterruptedError


def write_sources(folder, rows):
    return {
        dataset: DelimitedFiles(
            write_delimited(folder / dataset.name, dataset, rows[dataset])
        )
        for dataset in rows
    }


@pytest.fixture
def sources(tmp_path):
    return write_sources(tmp_path, SOURCE_ROWS)


def test_refresh_overwrites_previous_run(lakehouse, sources, tmp_path):
    refresh(
        lakehouse,
        write_sources(
            tmp_path / "earlier",
            SOURCE_ROWS | {IPS_ECOLE: [index_row(academie="EARLIER")] * 9},
        ),
    )
    refresh(lakehouse, sources)
    assert_same_rows(profile_lakehouse(lakehouse), EXPECTED_PROFILE)
    expected_ips_mart = [
        ("ORVÈNE", 90.0, 70.0, 130.0, 3),
        ("TAVE", 100.0, 100.0, 100.0, 3),
    ]
    assert_same_rows(lakehouse.read("gold_ips_by_academie"), expected_ips_mart)
    assert_same_rows(
        lakehouse.read("gold_effectifs_by_region"),
        [("ORVÈNE", 230, 2), ("TAVE", 300, 1)],
    )


def test_layers_refresh_separately_and_gold_integrity_is_checked(lakehouse, sources):
    with pytest.raises(LookupError):
        refresh(lakehouse, layers=["gold"])
    refresh(lakehouse, sources, layers=["bronze"])
    assert not lakehouse.exists("final_silver")
    refresh(lakehouse, layers=["silver"])
    refresh(lakehouse, layers=["gold"])
    assert_same_rows(profile_lakehouse(lakehouse), EXPECTED_PROFILE)

    lakehouse.overwrite(
        "gold_dim_date", lakehouse.read("final_silver").select("rentree_scolaire")
    )
    with pytest.raises(IntegrityError):
        check_star_integrity(lakehouse)


def test_layer_failure_skips_downstream_layers(lakehouse, sources):
    with pytest.raises(HeaderError):
        refresh(lakehouse, sources | {IPS_COLLEGE: sources[IPS_ECOLE]})
    assert not any(
        lakehouse.exists(table) for tables in LAYERS.values() for table in tables
    )


@pytest.mark.parametrize(
    "lines", [[IPS_ECOLE.headers, ["2020", "cut short"]], [IPS_ECOLE.headers[::-1]]]
)
def test_malformed_second_file_leaves_previous_load_readable(
    spark, lakehouse, sources, tmp_path, lines
):
    load_bronze(lakehouse, {IPS_ECOLE: sources[IPS_ECOLE]})
    write_delimited(tmp_path / "next" / "a.csv", IPS_ECOLE, [index_row(uai="next")] * 9)
    # Synthetic malformed file: a truncated line or a reordered header.
    (tmp_path / "next" / "b.csv").write_text(
        "\n".join(map(";".join, lines)), encoding="utf-8"
    )
    with pytest.raises(Py4JJavaError):
        load_bronze(lakehouse, {IPS_ECOLE: DelimitedFiles(str(tmp_path / "next"))})
    for instance in (
        lakehouse,
        Lakehouse.open(spark, f"{lakehouse.database}_again", lakehouse.location),
    ):
        assert_same_rows(
            instance.read("bronze_ips_ecole").select("uai"),
            [(row["uai"],) for row in SOURCE_ROWS[IPS_ECOLE]],
        )


def test_silver_tracks_bronze_source_version(spark, lakehouse, sources):
    refresh(lakehouse, sources, layers=["bronze", "silver"])
    assert matches_source_version(
        lakehouse,
        "final_silver",
        SchoolData.from_folder(spark, lakehouse.location).version,
    )
    refresh(lakehouse, sources, layers=["bronze"])
    assert not matches_source_version(
        lakehouse,
        "final_silver",
        SchoolData.from_folder(spark, lakehouse.location).version,
    )


@pytest.mark.parametrize("arguments", [{"layers": ["platinum"]}, {"sources": {}}])
def test_refresh_fails_fast_on_invalid_arguments(lakehouse, arguments):
    with pytest.raises(ValueError):
        refresh(lakehouse, **arguments)


def test_silver_fails_when_bronze_lacks_a_column(lakehouse, sources):
    load_bronze(lakehouse, sources)
    lakehouse.overwrite(
        "bronze_ips_college",
        sources[IPS_COLLEGE].read(lakehouse.spark, IPS_COLLEGE).drop("secteur"),
    )
    with pytest.raises(AnalysisException, match="secteur"):
        refresh(lakehouse, layers=["silver"])


def test_resume_rewrites_only_unfinished_table(spark, sources):
    failing_lakehouse = FailingFactLakehouse.scratch(spark)
    with pytest.raises(InterruptedError):
        refresh(failing_lakehouse, sources)
    files_before = {
        table: data_files(failing_lakehouse, table) for table, *_ in EXPECTED_PROFILE
    }

    # Simulate a process restart by opening a new database at the same location.
    lakehouse = Lakehouse.open(
        spark, f"{failing_lakehouse.database}_restarted", failing_lakehouse.location
    )
    refresh(lakehouse, sources, resume=True)
    rewritten_tables = [
        table
        for table, files in files_before.items()
        if files != data_files(lakehouse, table)
    ]
    assert rewritten_tables == ["gold_fait_effectifs"]
    expected_runs = [
        (table, 2 if table == "gold_fait_effectifs" else 1, row_count)
        for table, _, row_count, *_ in EXPECTED_PROFILE
    ]
    assert_same_rows(RunJournal(lakehouse).report(), expected_runs)


def test_resume_rebuilds_stale_tables(lakehouse, sources):
    load_bronze(lakehouse, sources)
    refresh(lakehouse, layers=["silver"])
    refresh(lakehouse, sources, layers=["bronze", "silver"], resume=True)
    assert RunJournal(lakehouse).finished_tables()["final_silver"] == 2


def test_bronze_load_is_idempotent(lakehouse, sources):
    for _ in range(2):
        load_bronze(lakehouse, {IPS_ECOLE: sources[IPS_ECOLE]})
    profile_df = profile_bronze(lakehouse, [IPS_ECOLE]).filter(
        "column_name = 'nom_commune'"
    )
    assert_same_rows(profile_df, [("bronze_ips_ecole", "nom_commune", 4, 1, 1, 18)])
