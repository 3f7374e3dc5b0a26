"""Jobs that build silver and gold from the raw tables in `data_dir`.

Tables are written to the session's configured database (see `Lakehouse.of_session`) and returned as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name

from cartable.operators.conform import union_by_name, union_tagged
from cartable.operators.copies import expand_copies
from cartable.operators.profiling import preview
from cartable.operators.star import Dimension, star_join
from cartable.plans import gold, keyed_star, records, silver
from cartable.plans.data import SchoolData
from cartable.plans.standardise import standardise_spelling
from cartable.plans.stored_records import record_coverage, store_records
from cartable.plans.views import LABELS, publish_views
from cartable.sources.datasets import DATASETS
from cartable.sources.lakehouse import Lakehouse
from cartable.sources.layout import ClusteredTable
from cartable.sources.scratch import materialise

BY_ACADEMIE = ClusteredTable(
    "gold_enriched_by_academie", split_by="academie", order_by=("departement", "uai")
)


def bronze_preview(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Preview the first rows of each raw table to spot-check a load.

    Rows are sorted by all columns, so the preview is deterministic regardless of storage layout.
    """
    data = SchoolData.from_folder(spark, data_dir)
    return union_tagged(
        {dataset.name: preview(data.table(dataset.name), rows) for dataset in DATASETS},
        "table_name",
    )


def standardise_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform both index sources to one typed schema without dropping rows.

    `niveau` distinguishes écoles from collèges. The pupil count and index are parsed as numbers, with null for
    values such as `NS` or `<5`. All other strings are unchanged, so codes keep their leading zeros.
    """
    return SchoolData.from_folder(spark, data_dir).index


def standardise_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the codes, names, sector and year of every index row.

    Other jobs compare strings exactly. After normalisation, values that differ only in case, whitespace, Unicode
    form or leading zeros compare equal, and empty strings become null.
    """
    return standardise_spelling(SchoolData.from_folder(spark, data_dir).index)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish `final_silver`: the complete index rows of both levels, left-joined to enrolment by name.

    A row appears once per matching enrolment row, or once if unmatched. `fanout_inflation` measures how this
    fan-out inflates totals; use `dedup_school_years` for metrics without duplicates.
    """
    return _publish_silver(Lakehouse.of_session(spark), data_dir)


def silver_critical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a lenient silver table for analyses that tolerate a missing name or location.

    Only rows missing a year, identifier, pupil count or index are dropped. Each distinct row is kept once, with
    its occurrence count in `copies`.
    """
    lenient_silver = silver.build_lenient_silver(
        SchoolData.from_folder(spark, data_dir).index
    )
    return Lakehouse.of_session(spark).publish(
        "silver_critical_columns", lenient_silver
    )


def dedup_school_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate index records by school and year to avoid double counting.

    Complete rows with a positive pupil count are ranked by pupil count, then index, both descending. The other
    columns break remaining ties, so the result does not depend on row order.
    """
    return SchoolData.from_folder(spark, data_dir).school_years()


def dedup_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate enrolment by school and year, keeping the class count and pupils per grade.

    Rows are ranked by pupil count, then class count, both descending. All values come from the top-ranked row.
    """
    return SchoolData.from_folder(spark, data_dir).enrolment_years()


def silver_bucketed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the index and enrolment school-year records, bucketed so that they join without a shuffle.

    Jobs run with `--stored-records` read these tables instead of the raw ones and reject them if the raw data has
    changed, so rerun this job after each refresh. Returns record and match counts per level and year.
    """
    data = SchoolData.from_folder(spark, data_dir)
    lakehouse = Lakehouse.of_session(spark)
    store_records(lakehouse, data.index, data.enrolment, data.version)
    return record_coverage(lakehouse)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, publish the eight gold tables from it, and check referential integrity.

    Returns the row count, distinct row count and pupil total of each gold table.
    """
    lakehouse = Lakehouse.of_session(spark)
    _publish_silver(lakehouse, data_dir)
    gold.publish_gold(lakehouse)
    return gold.profile_tables(lakehouse, gold.GOLD_TABLES)


def gold_ips_by_academie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean, minimum and maximum social index per académie.

    Silver rows are weighted equally across all years and both levels; `nombre_ecoles` is the row count.
    """
    return _publish_gold(
        spark, gold.INDEX_MART_TABLE, SchoolData.from_folder(spark, data_dir).silver
    )


def gold_effectifs_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pupil total and the number of distinct school names per académie.

    Pupil counts are summed over all silver rows. Schools that share a name count once in `nombre_ecoles`.
    """
    return _publish_gold(
        spark, gold.PUPIL_MART_TABLE, SchoolData.from_folder(spark, data_dir).silver
    )


def gold_enriched_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every silver row with its social band.

    `categorie_ips` is `Faible` for an index below 80, `Moyen` below 120, and `Élevé` at 120 or above.
    """
    return _publish_gold(
        spark, gold.ENRICHED_TABLE, _build_silver_rows(spark, data_dir)
    )


def gold_dim_ecole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the school dimension: each combination of name, académie, département and sector in silver."""
    return _publish_dimension(spark, data_dir, gold.DIM_ECOLE)


def gold_dim_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the index dimension: each index value in silver, with its band."""
    return _publish_dimension(spark, data_dir, gold.DIM_IPS)


def gold_dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the geography dimension: each combination of commune code, commune and département code in silver."""
    return _publish_dimension(spark, data_dir, gold.DIM_GEO)


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date dimension: each school year in silver, in its source format."""
    return _publish_dimension(spark, data_dir, gold.DIM_DATE)


def gold_fait_effectifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table: the pupil count of every silver row, with its school, location and index.

    Rows are not aggregated. `star_keyed_fact` builds an aggregated fact table that references all four dimensions.
    """
    return _publish_gold(spark, gold.FACT_TABLE, _build_silver_rows(spark, data_dir))


def gold_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four dimensions and join the enriched rows to them to build the flat reporting view.

    Silver is materialised once for all five uses, and its duplicates are expanded only after the joins.
    """
    lakehouse = Lakehouse.of_session(spark)
    silver_with_counts = materialise(SchoolData.from_folder(spark, data_dir).silver)
    gold.publish_tables(lakehouse, silver_with_counts, gold.DIMENSION_TABLES)
    joined = star_join(
        gold.enrich(silver_with_counts), map(lakehouse.read, gold.DIMENSION_TABLES)
    )
    return expand_copies(joined).select(*gold.FLAT_VIEW_COLUMNS)


def gold_labelled_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold with views under French labels, such as `Rentrée scolaire` and `Total élèves`.

    The views go to the database `<database>_reports`. Returns the flat view as a dashboard would join it from them.
    """
    lakehouse = Lakehouse.of_session(spark)
    _publish_silver(lakehouse, data_dir)
    gold.publish_gold(lakehouse)
    views = publish_views(
        lakehouse,
        [silver.SILVER_TABLE, *gold.GOLD_TABLES],
        f"{lakehouse.database}_reports",
    )
    joined = star_join(
        views[gold.ENRICHED_TABLE], (views[table] for table in gold.DIMENSION_TABLES)
    )
    return joined.select(*(LABELS[name] for name in gold.FLAT_VIEW_COLUMNS))


def star_keyed_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an aggregated fact table that references all four dimensions by integer surrogate keys.

    The stored fact table contains only keys and measures. Returns it joined to its dimension attributes.
    """
    lakehouse = Lakehouse.of_session(spark)
    keyed_star.publish_keyed_star(
        lakehouse, gold.enrich(SchoolData.from_folder(spark, data_dir).silver)
    )
    return keyed_star.read_keyed_star(lakehouse)


def dim_school_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an SCD Type 2 school dimension for point-in-time reporting.

    A new version starts whenever the name, sector or commune changes. It is valid from `valid_from` (inclusive) to
    `valid_to` (exclusive), which is null for the current version.
    """
    history = records.build_school_history(
        SchoolData.from_folder(spark, data_dir).school_years()
    )
    return Lakehouse.of_session(spark).publish("gold_dim_school_history", history)


def gold_clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the enriched table so that queries on one académie or département scan less data.

    Each académie is written to separate files, sorted by département and identifier. Returns file layout
    statistics per département.
    """
    lakehouse = Lakehouse.of_session(spark)
    BY_ACADEMIE.overwrite(lakehouse, gold.enrich(_build_silver_rows(spark, data_dir)))
    clustered = lakehouse.read(BY_ACADEMIE.name)
    group_columns = ("academie", "departement")
    # String min/max uses a sort-based aggregate, so first reduce the input to one row per school and one per file.
    schools = clustered.groupBy(*group_columns, "uai").agg(
        count("*").alias("rows"), F.sum("effectifs").alias("pupils")
    )
    files = clustered.select(*group_columns, input_file_name().alias("file")).distinct()
    combined = union_by_name([schools, files], allow_missing=True)
    return combined.groupBy(*group_columns).agg(
        F.sum("rows").alias("row_count"),
        F.sum("pupils").alias("total_eleves"),
        F.min("uai").alias("min_uai"),
        F.max("uai").alias("max_uai"),
        count("file").alias("file_count"),
    )


def _publish_silver(lakehouse: Lakehouse, data_dir: str) -> DataFrame:
    SchoolData.from_folder(lakehouse.spark, data_dir).store_silver(lakehouse)
    return silver.read_silver(lakehouse)


def _build_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return SchoolData.from_folder(spark, data_dir).silver_rows.drop("niveau")


def _publish_gold(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    return Lakehouse.of_session(spark).publish(table, gold.GOLD_TABLES[table](rows))


def _publish_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Publish a dimension without reading enrolment, since that join only adds duplicates, which dimensions drop."""
    return _publish_gold(
        spark,
        gold.dimension_table(dimension),
        SchoolData.from_folder(spark, data_dir).complete_index,
    )
