"""End-to-end CLI tests, from source files to reports. All files and messages are synthetic."""

import json
import subprocess
import sys
import time
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartable.catalogue import FEED_JOBS, JOBS
from cartable.cli import main
from cartable.plans.gold import PUPIL_MART_TABLE
from cartable.plans.stored_records import STORED_RECORDS_SETTING
from cartable.session import SETTINGS
from cartable.sources.datasets import (
    DEPARTEMENTS,
    EFFECTIFS_ECOLE,
    IPS_COLLEGE,
    IPS_ECOLE,
)
from cartable.sources.lakehouse import (
    DATABASE_SETTING,
    FORMAT_SETTING,
    LOCATION_SETTING,
    Lakehouse,
)
from tests.made_up import (
    DEPARTEMENT_ROWS,
    enrolment_row,
    index_row,
    make_message,
    write_delimited,
    write_table,
)
from tests.support import assert_same_rows

REPOSITORY = Path(__file__).parents[1]


@pytest.fixture
def database():
    return f"schools_{uuid.uuid4().hex}"


@pytest.fixture
def lake(tmp_path):
    return str(tmp_path / "lake")


@pytest.fixture
def cartable(spark, configure, monkeypatch, database, lake):
    """Return a CLI runner for a new lakehouse. It reuses the test SparkSession, whose config is restored afterwards."""
    monkeypatch.delitem(SETTINGS, "spark.sql.session.timeZone")
    configure(
        {
            DATABASE_SETTING: "",
            LOCATION_SETTING: "",
            FORMAT_SETTING: "parquet",
            STORED_RECORDS_SETTING: "false",
        }
    )
    return lambda *args: main(
        [*map(str, args), "--database", database, "--location", lake]
    )


@pytest.fixture
def source_options(tmp_path):
    """Write source files and return their CLI options.

    One école matches two CSV enrolment rows, and one collège matches three JSON enrolment rows.
    """
    college = index_row(uai="0750002C", ips="130")
    json_file = tmp_path / "effectifs_college.json"
    json_file.write_text(
        json.dumps([{"Département": "VALÉON", "Patronyme": "PRÉVAL"}] * 3)
    )
    return [
        *(
            "--ips-ecole",
            write_delimited(
                tmp_path / "ips_ecole.csv", IPS_ECOLE, [index_row(ips="70")]
            ),
        ),
        *(
            "--ips-college",
            write_delimited(tmp_path / "ips_college.csv", IPS_COLLEGE, [college]),
        ),
        *(
            "--effectifs-ecole",
            write_delimited(
                tmp_path / "effectifs.csv", EFFECTIFS_ECOLE, [enrolment_row()] * 2
            ),
        ),
        *("--effectifs-college", json_file, "--json-arrays", "effectifs_college"),
    ]


def test_every_job_appears_in_list_output_and_readme(capsys):
    main(["list"])
    output = capsys.readouterr().out
    readme = (REPOSITORY / "README.md").read_text("utf-8")
    assert [
        name
        for name in JOBS | FEED_JOBS
        if f"  {name} " not in output or f"`{name}`" not in readme
    ] == []


def test_describe_lists_job_parameters(capsys):
    main(["describe", "lowest_ips_schools"])
    assert "Parameters: count=10" in capsys.readouterr().out


@pytest.mark.parametrize(
    "words",
    [
        ["run", "lowest_ips_schools", "anywhere", "--set", "size=3"],
        ["run", "lowest_ips_schools", "anywhere", "--set", "count=few"],
        ["run", "feed_upsert", "anywhere", "--set", "afresh=maybe"],
        ["follow", "pairs", "anywhere", "--database", "schools"],
        ["refresh"],
    ],
)
def test_invalid_arguments_exit_with_error(words):
    with pytest.raises(SystemExit) as exc_info:
        main(words)
    assert exc_info.value.code


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_refreshed_lakehouse_supports_views_and_jobs(
    spark, cartable, database, lake, source_options, tmp_path, table_format
):
    cartable(
        "refresh",
        *source_options,
        "--format",
        table_format,
        "--views",
        f"{database}_reports",
    )
    mart_df = spark.sql(
        f"SELECT `Académie`, `Total élèves`, `Nombre d'écoles` FROM {database}_reports.{PUPIL_MART_TABLE}"
    )
    assert_same_rows(mart_df, [("ORVÈNE", 500, 1)])
    assert (
        spark.table(f"{database}_reports.bronze_ips_college").columns
        == IPS_COLLEGE.headers
    )

    reference_rows = [dict(zip(DEPARTEMENTS.columns, row)) for row in DEPARTEMENT_ROWS]
    cartable(
        "load",
        "departements",
        write_delimited(tmp_path / "departements.csv", DEPARTEMENTS, reference_rows),
    )
    cartable("run", "silver_bucketed_records", lake)
    cartable("run", "territory_rollup", lake, "--stored-records")
    regions_df = spark.table(f"{database}.gold_territory_rollup").filter(
        "zone_level = 'region'"
    )
    assert_same_rows(
        regions_df.select("region_academique", "ips_pondere"),
        [("CENTRE", 70.0), ("CENTRE", 130.0)],
    )


def test_set_option_passes_parameter_to_job(cartable, awkward_data, tmp_path):
    cartable(
        "run",
        "lowest_ips_schools",
        awkward_data,
        "--set",
        "count=2",
        "--output",
        tmp_path / "lowest",
    )
    assert set(pq.read_table(tmp_path / "lowest")["rank_no"].to_pylist()) == {1, 2}


def test_received_delivery_is_validated_and_loaded(spark, cartable, lake, tmp_path):
    for name in ("ecole_1.csv", "ecole_2.csv"):
        write_delimited(tmp_path / "delivery" / "ips" / name, IPS_ECOLE, [index_row()])
    cartable("receive", tmp_path / "delivery")
    cartable("run", "delivery_resent_rows", lake, "--output", tmp_path / "resent")
    expected = [("ips/ecole_1.csv", 1, 1, 0, False), ("ips/ecole_2.csv", 1, 0, 1, True)]
    assert_same_rows(spark.read.parquet(str(tmp_path / "resent")), expected)


def test_watch_ingests_files_into_bronze(spark, cartable, database, tmp_path):
    write_delimited(tmp_path / "landing" / "a.csv", EFFECTIFS_ECOLE, [enrolment_row()])
    cartable("watch", "effectifs_ecole", tmp_path / "landing")
    assert_same_rows(
        spark.table(f"{database}.bronze_effectifs_ecole").select("nombre_eleves"),
        [(100,)],
    )


def test_all_feed_jobs_run_on_same_refreshed_lakehouse(
    spark, cartable, database, lake, source_options, tmp_path
):
    write_table(
        tmp_path / "feed" / "0.parquet",
        "ips_feed",
        [make_message(1, 1), make_message(2, 2, nom_etablissement="NEW")],
    )
    write_table(
        tmp_path / "reports" / "0.parquet",
        "effectifs_feed",
        [enrolment_row() | make_message(1, 3)],
    )
    cartable("refresh", *source_options)
    for job in FEED_JOBS:
        cartable(
            "follow",
            job,
            tmp_path / "feed",
            *(["--reports", tmp_path / "reports"] if job == "pairs" else []),
        )
    cartable("compact")
    cartable("run", "json_ingest", lake)
    expected = {
        "bronze_ips_feed": 2,
        "silver_feed_records": 2,
        "silver_feed_log": 3,
        "gold_live_ips_by_academie": 1,
        "gold_live_dim_ecole": 2,
        "gold_feed_activity": 1,
        "silver_feed_pairs": 2,
    }
    lakehouse = Lakehouse.open(spark, database, lake)
    assert {table: lakehouse.read(table).count() for table in expected} == expected


def test_process_cleans_up_only_its_own_checkpoints(
    monkeypatch, awkward_data, tmp_path
):
    checkpoint_dir = tmp_path / "shared"
    (checkpoint_dir / "step_of_another_process").mkdir(parents=True)
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS",
        f"--conf spark.checkpoint.dir={checkpoint_dir} pyspark-shell",
    )
    command = [
        "run",
        "csv_infer_types",
        awkward_data,
        "--master",
        "local[2]",
        "--output",
        str(tmp_path / "types"),
    ]
    subprocess.run(
        [sys.executable, "-m", "cartable", *command],
        cwd=REPOSITORY,
        check=True,
        timeout=300,
    )
    assert pq.read_table(tmp_path / "types").num_rows > 0

    # Poll for cleanup because the JVM exits shortly after the Python process.
    deadline = time.monotonic() + 30
    while len(list(checkpoint_dir.glob("step_*"))) > 1 and time.monotonic() < deadline:
        time.sleep(0.2)
    assert [path.name for path in checkpoint_dir.glob("step_*")] == [
        "step_of_another_process"
    ]
