"""Consistency checks between jobs that derive the same results in different ways."""

import pytest
from pyspark.sql import functions as F

from cartable.catalogue import JOBS
from cartable.operators.conform import project_as, union_by_name
from cartable.operators.star import star_join
from cartable.plans.data import SchoolData
from cartable.plans.gold import DIMENSIONS, enrich
from cartable.plans.standardise import standardise, union_index_sources
from cartable.sources.datasets import IPS_COLLEGE, IPS_ECOLE
from tests.support import assert_same_rows


@pytest.fixture
def job(spark, awkward_data):
    return lambda name: JOBS[name](spark, awkward_data)


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_silver_matches_complete_ips_rows_of_full_outer_joins(job):
    def select_ips_columns(level, dataset):
        column_mapping = {name: f"{dataset.name}_{name}" for name in dataset.columns}
        return project_as(job(f"reconcile_{level}_outer"), column_mapping)

    ips_df = union_index_sources(
        select_ips_columns("ecole", IPS_ECOLE),
        select_ips_columns("college", IPS_COLLEGE),
    )
    assert_same_rows(job("silver_build"), standardise(ips_df).drop("niveau").dropna())


def test_key_audit_predicts_join_row_count(job):
    predicted_count = total(
        job("reconcile_key_audit").filter("niveau = 'ecole'"), "joined_rows"
    )
    assert predicted_count == job("reconcile_ecole_outer").count()


def test_every_ips_row_is_either_rejected_or_reaches_silver(job):
    valid_count = total(job("fanout_inflation"), "source_rows")
    assert valid_count + job("rejected_rows").count() == job("standardise_ips").count()


def test_every_delivered_line_is_either_loaded_or_quarantined(spark, job, awkward_data):
    lines_df = (
        SchoolData.from_folder(spark, awkward_data)
        .table("delivery_lines")
        .filter("line_no > 1 AND line_text != ''")
    )
    processed_df = union_by_name(
        [job("csv_delivery_load"), job("csv_quarantine")], allow_missing=True
    )
    assert_same_rows(
        processed_df.select("file_name", "line_no"),
        lines_df.select("file_name", "line_no"),
    )


def test_integrity_check_predicts_star_join_row_count(job):
    enriched_df = enrich(job("standardise_ips"))
    joined_df = star_join(
        enriched_df, (dimension.members(enriched_df) for dimension in DIMENSIONS)
    )
    assert (
        joined_df.count()
        == job("star_integrity_check")
        .filter("dimension_name = 'all'")
        .first()
        .matched_rows
    )
