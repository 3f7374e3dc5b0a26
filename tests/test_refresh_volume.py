"""A refresh minimises shuffle volume and storage size."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from cartable.plans.data import SchoolData
from cartable.plans.refresh import refresh
from cartable.plans.silver import SILVER_TABLE, CONCURRENT_WRITER_SETTINGS, read_silver
from cartable.session import default_settings
from tests.made_up import enrolment_row, index_row
from tests.support import assert_same_rows, data_files
from tests.test_refresh import SOURCE_ROWS, write_sources

CODEC = "spark.sql.parquet.compression.codec"


def test_large_ips_table_repartitions_only_rare_years(spark, configure, lakehouse):
    configure({"spark.sql.autoBroadcastJoinThreshold": "30k"})
    year = expr(
        "CASE WHEN id % 100 = 0 THEN 'stray' WHEN id % 3 = 0 THEN '' WHEN id % 3 = 1 THEN '2022-2023' END"
    )
    constants = {
        name: lit(value) for name, value in (enrolment_row() | index_row()).items()
    }
    columns = constants | {"uai": col("id").cast("string"), "rentree_scolaire": year}
    data = SchoolData(
        lambda name: spark.range(
            0, 2_000 if name.startswith("ips") else 2, 1, 4
        ).withColumns(columns)
    )
    data.store_silver(lakehouse)
    assert_same_rows(read_silver(lakehouse), data.silver_rows.drop("niveau"))
    files_per_partition = Counter(
        path.parent for path in data_files(lakehouse, SILVER_TABLE)
    )
    assert sorted(files_per_partition.values()) == [1, 1, 4, 4, 4, 4]
    assert all(
        spark.conf.get(name, None) is None for name in CONCURRENT_WRITER_SETTINGS
    )


@pytest.mark.parametrize(
    "settings, codec", [({}, "ZSTD"), ({CODEC: "snappy"}, "SNAPPY")]
)
def test_refresh_uses_zstd_unless_session_sets_codec(
    configure, lakehouse, tmp_path, settings, codec
):
    configure(settings)
    refresh(lakehouse, write_sources(tmp_path, SOURCE_ROWS), layers=["bronze"])
    footers = map(pq.read_metadata, data_files(lakehouse, "bronze_ips_ecole"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {codec}
    assert lakehouse.spark.conf.get(CODEC, None) == settings.get(CODEC)


def test_default_settings_are_reverted_on_exception(spark):
    with pytest.raises(InterruptedError), default_settings(spark, {CODEC: "gzip"}):
        raise InterruptedError
    assert spark.conf.get(CODEC, None) is None
