"""Each job returns the same schema and rows as its SQL definition."""

import pytest

from cartable.catalogue import JOBS
from cartable.definitions import SQL_FILES, render_definition
from tests.support import assert_matches_sql

DATA_FIXTURES = ["sample_data", "awkward_data", "no_data"]

# Jobs with implementation-dependent columns, mapped to (SQL definition of the other columns, excluded columns).
PARTIAL_SQL_REFERENCES = {
    "star_keyed_fact": (
        "keyed_fact_without_keys",
        ["ecole_key", "ips_key", "geo_key", "date_key"],
    ),
    "gold_clustered_layout": ("clustered_layout_without_files", ["file_count"]),
}


@pytest.mark.parametrize(
    "job",
    [name for name in JOBS if name in SQL_FILES or name in PARTIAL_SQL_REFERENCES],
)
@pytest.mark.parametrize("folder", DATA_FIXTURES)
def test_job_matches_sql_definition(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    sql_name, excluded_columns = PARTIAL_SQL_REFERENCES.get(job, (job, []))
    assert_matches_sql(
        JOBS[job](spark, data_dir).drop(*excluded_columns),
        render_definition(sql_name),
        data_dir,
    )


@pytest.mark.parametrize(
    "job", ["silver_build", "silver_replace_years", "gold_star_join", "csv_quarantine"]
)
def test_job_matches_sql_definition_with_auto_broadcast_disabled(
    spark, configure, awkward_data, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_matches_sql(
        JOBS[job](spark, awkward_data), render_definition(job), awkward_data
    )
