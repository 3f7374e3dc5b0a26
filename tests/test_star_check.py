"""Test the integrity check on the stored star schema, which compares row counts one dimension at a time."""

import pytest
from pyspark.sql.functions import col

from cartable.operators.star import IntegrityError, star_join
from cartable.plans import gold
from cartable.plans.data import SchoolData
from cartable.sources.scratch import materialise
from tests.made_up import index_row, write_tables


@pytest.fixture
def star(spark, lakehouse, tmp_path):
    index_rows = [index_row(uai=str(n), ips=str(90 + n % 2)) for n in range(100)]
    silver = SchoolData.from_folder(
        spark, write_tables(tmp_path, ips_ecole=index_rows)
    ).complete_index
    gold.publish_tables(
        lakehouse, silver, [gold.ENRICHED_TABLE, *gold.DIMENSION_TABLES]
    )
    return lakehouse


def test_integrity_check_joins_one_row_per_dimension_member(star, monkeypatch):
    input_row_counts = []

    def spy_star_join(df, dimensions):
        input_row_counts.append(df.count())
        return star_join(df, dimensions)

    monkeypatch.setattr(gold, "star_join", spy_star_join)
    gold.check_star_integrity(star)
    assert input_row_counts == [1, 2, 1, 1]


def test_integrity_error_names_dimension_that_drops_or_duplicates_rows(star):
    dim_df = materialise(star.read("gold_dim_ips"))
    for invalid_dim_df, expected_count in (
        (dim_df.limit(0), 0),
        (dim_df.union(dim_df.filter(col("ips_indice") == 90)), 150),
    ):
        star.overwrite("gold_dim_ips", invalid_dim_df)
        with pytest.raises(
            IntegrityError, match=f"gold_dim_ips returns {expected_count} rows for 100"
        ):
            gold.check_star_integrity(star)
