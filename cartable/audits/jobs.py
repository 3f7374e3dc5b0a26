"""Jobs that audit the raw tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartable.audits import matching, repairs, sources, star
from cartable.plans.data import SchoolData
from cartable.plans.standardise import COLLEGE, ECOLE
from cartable.sources.lakehouse import Lakehouse


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and unparseable values in the IPS tables, per level and column.

    `sole_cause_count` is the number of rows that silver would gain if only that column were fixed.
    """
    return sources.audit_completeness(SchoolData.from_folder(spark, data_dir).raw_index)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the IPS rows dropped from silver, listing their invalid columns.

    Numeric fields keep their raw values, so a suppressed IPS (`NS`) can be distinguished from a missing one.
    """
    rejected = sources.get_rejected_rows(
        SchoolData.from_folder(spark, data_dir).raw_index
    )
    return Lakehouse.of_session(spark).publish("quarantine_index_rows", rejected)


def recoverable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected IPS rows by filling missing values from the same school's other rows.

    Only names, locations and the sector are filled, and only when all those rows agree. Measures are never imputed.
    """
    return repairs.fill_incomplete_rows(SchoolData.from_folder(spark, data_dir).index)


def enrolment_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enrolment rows that fail each validation rule, per level and year.

    Keys must be present and unique, counts must be present and non-negative, grade counts must sum to the total,
    and an école with pupils must have at least one class.
    """
    return sources.audit_enrolment_rules(
        SchoolData.from_folder(spark, data_dir).enrolment
    )


def enrolment_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for enrolment counts that can be derived from the record's other counts.

    Covers a total with an extra zero, or a single missing or negative grade count. Stored data is not modified.
    """
    return repairs.derive_count_corrections(
        SchoolData.from_folder(spark, data_dir).enrolment_years(up_to="eleves_ulis")
    )


def geography_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the département code, name and académie of IPS rows against the official reference table.

    Returns each distinct combination with its row count, the expected names and the first validation error.
    """
    data = SchoolData.from_folder(spark, data_dir)
    return sources.audit_geography(data.index, data.table("departements"))


def reconcile_ecole_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the école IPS and enrolment tables on the silver join keys.

    Columns are prefixed with their table name, and `match_status` indicates which sides are present.
    """
    data = SchoolData.from_folder(spark, data_dir)
    return matching.outer_join_sources(
        ECOLE, data.table("ips_ecole"), data.table("effectifs_ecole")
    )


def reconcile_college_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the collège IPS and enrolment tables on the silver join keys.

    Collèges are joined on département and location only; the school name is not part of the join key.
    """
    data = SchoolData.from_folder(spark, data_dir)
    return matching.outer_join_sources(
        COLLEGE, data.table("ips_college"), data.table("effectifs_college")
    )


def reconcile_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows on each side and the expected output rows per silver join key.

    This detects unmatched keys and fan-out with a single aggregation, without running the joins.
    """
    data = SchoolData.from_folder(spark, data_dir)
    return matching.audit_join_keys(data.raw_index, data.enrolment)


def approx_hot_join_keys(
    spark: SparkSession, data_dir: str, *, share: float = matching.HOT_KEY_SHARE
) -> DataFrame:
    """Find the most frequent enrolment join keys in a single pass with bounded memory.

    Returns every key that accounts for at least `share` of its table's rows, and none below half that threshold.
    """
    return matching.find_hot_keys(
        SchoolData.from_folder(spark, data_dir).enrolment, share
    )


def fanout_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out inflates pupil totals and shifts the mean IPS.

    Per académie and level, `source_` metrics count each IPS row once and `silver_` metrics include duplicates.
    """
    return matching.measure_join_fanout(SchoolData.from_folder(spark, data_dir).silver)


def reconcile_by_uai(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join IPS and enrolment records one-to-one on school identifier and year.

    Every record from either side appears once. `pupil_gap` is the difference between the two pupil counts.
    """
    data = SchoolData.from_folder(spark, data_dir)
    schools = data.school_years(up_to="departement")
    enrolment = data.enrolment_years(up_to="departement")
    return matching.match_by_identifier(schools, enrolment)


def link_schools_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match écoles across the two sources by name within a commune, for when identifiers are unreliable.

    Each IPS school name is matched to the closest enrolment name, if any, within a case-insensitive edit distance of 2.
    """
    data = SchoolData.from_folder(spark, data_dir)
    return matching.match_by_name(
        data.table("ips_ecole"), data.table("effectifs_ecole")
    )


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and pupils that each dimension join would silently drop if incomplete rows were kept.

    Null join keys never match. The `all` row reports the combined loss across the four joins.
    """
    return star.audit_join_losses(SchoolData.from_folder(spark, data_dir).index)


def fact_link_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows that match multiple dimension rows and would be overcounted in reports.

    The school dimension includes the sector but the fact table does not, so a name used in two sectors matches twice.
    """
    return star.find_ambiguous_links(SchoolData.from_folder(spark, data_dir).silver)
