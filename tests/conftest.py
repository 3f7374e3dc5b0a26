from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartable.catalogue import JOBS
from cartable.session import build_session
from cartable.sources.lakehouse import DATABASE_SETTING, LOCATION_SETTING, Lakehouse
from tests.made_up import make_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler: the test queries are too short to benefit from it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a non-UTC zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lakehouse(spark: SparkSession) -> Lakehouse:
    return Lakehouse.scratch(spark)


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Callable:
    """Run a job on the given rows, with all other tables empty."""
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def in_one_database(configure, lakehouse: Lakehouse) -> None:
    """Configure all jobs in a test to publish to the same database."""
    configure(
        {DATABASE_SETTING: lakehouse.database, LOCATION_SETTING: lakehouse.location}
    )


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_dirty_tables(seed=7))


@pytest.fixture(scope="session")
def no_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
