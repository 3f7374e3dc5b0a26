"""Reporting jobs for the raw tables in `data_dir`.

Reports on silver include its duplicates, as the gold marts do. The others count each school once per year, and
select columns only `up_to` the last one they need, which reduces the data scanned and shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartable.analysis import classes, continuity, distribution, territory, trends
from cartable.plans.data import SchoolData
from cartable.plans.records import college_years_with_spread
from cartable.sources.lakehouse import Lakehouse


def totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver row counts, pupil totals and mean IPS per académie, département and school level."""
    totals = territory.aggregate_totals(
        SchoolData.from_folder(spark, data_dir).silver, *territory.ZONE_KEYS, "niveau"
    )
    return Lakehouse.of_session(spark).publish("gold_totals_by_level", totals)


def filter_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver for the académies and départements included in each saved study area.

    Study areas are defined in `zone_lists`. A `drop` rule always takes precedence, and a list without `keep` rules
    includes every zone by default.
    """
    data = SchoolData.from_folder(spark, data_dir)
    return territory.get_zones_by_study_area(
        territory.aggregate_totals(data.silver, *territory.ZONE_KEYS),
        data.table("zone_lists"),
    )


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a rollup of school counts, pupil totals and IPS, from national down to département level.

    Zones come from the official reference table. Schools with an unknown code are grouped under `INCONNU`, so that
    every rollup level adds up to the same totals.
    """
    data = SchoolData.from_folder(spark, data_dir)
    rollup = territory.rollup_by_territory(
        data.school_years(up_to="code_departement"), data.table("departements")
    )
    return Lakehouse.of_session(spark).publish("gold_territory_rollup", rollup)


def lowest_ips_schools(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the `count` lowest-IPS schools per département, level and year, with the group's mean IPS.

    Ties are broken by pupil count, descending.
    """
    schools = SchoolData.from_folder(spark, data_dir).school_years(up_to="nom_commune")
    return territory.get_most_disadvantaged_schools(schools, count)


def sector_ips_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the IPS gap between private and public schools per département, level and year.

    Each sector's IPS is weighted by pupil count. The gap is null when either sector is missing.
    """
    return territory.compute_sector_gap(
        SchoolData.from_folder(spark, data_dir).school_years()
    )


def social_segregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose school IPS variance in each département into between-commune and within-commune components.

    The first reflects residential segregation; the second reflects differences among schools in the same commune.
    """
    return territory.compute_commune_segregation(
        SchoolData.from_folder(spark, data_dir).school_years(up_to="code_insee")
    )


def college_segregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the between-collège share of pupil-level IPS variance per département and year.

    `segregation_index` is 0 when all collèges have the same IPS and 1 when there is no within-school variance.
    It requires the within-school standard deviation, which only collèges report, and only in some years.
    """
    colleges = college_years_with_spread(
        SchoolData.from_folder(spark, data_dir).table("ips_college")
    )
    return territory.compute_pupil_segregation(colleges)


def commune_level_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the IPS of écoles and collèges per commune and year.

    A ratio well below 1 suggests that more advantaged pupils leave the commune after primary school.
    """
    return territory.compute_level_gap(
        SchoolData.from_folder(spark, data_dir).school_years(up_to="nom_commune")
    )


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each académie's distribution of silver rows and pupils by social band, including empty bands."""
    return distribution.compute_band_shares(
        SchoolData.from_folder(spark, data_dir).silver
    )


def ips_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact IPS percentiles (10, 25, 50, 75, 90) and the standard deviation per académie from silver."""
    return distribution.compute_quantiles(
        SchoolData.from_folder(spark, data_dir).silver
    )


def approx_ips_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IPS deciles per level and school year, without a sort.

    Each estimate is an observed value with a relative rank error of at most 0.1%.
    """
    return distribution.estimate_deciles(SchoolData.from_folder(spark, data_dir).index)


def approx_school_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of school names and identifiers in silver, per académie and nationally.

    Memory usage is bounded, and the standard error is below 1%.
    """
    return distribution.estimate_school_counts(
        SchoolData.from_folder(spark, data_dir).complete_index
    )


def ips_decile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute school size, IPS range and private-sector share per national IPS decile."""
    return distribution.compute_decile_profile(
        SchoolData.from_folder(spark, data_dir).school_years()
    )


def poverty_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the poverty index, poverty gap and priority status for each school and year.

    The poverty index is the percentage of pupils in the same level and year who attend a school with a higher IPS.
    The gap is the school's relative IPS shortfall below the upper bound of the low band.
    """
    data = SchoolData.from_folder(spark, data_dir)
    metrics = distribution.compute_poverty_metrics(
        data.school_years(), data.enrolment_years(up_to="education_prioritaire")
    )
    return Lakehouse.of_session(spark).publish("gold_poverty_index", metrics)


def pupils_ips_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress school size on IPS per académie.

    Returns the least-squares slope, intercept and correlation over the silver rows, or null where undefined.
    """
    return trends.regress_size_on_index(SchoolData.from_folder(spark, data_dir).silver)


def yearly_pupil_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pupil totals and year-over-year growth per académie, level and social band.

    Growth is null when the previous year is missing.
    """
    return trends.compute_yearly_pupil_growth(
        SchoolData.from_folder(spark, data_dir).school_years(up_to="academie")
    )


def ips_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year change in each académie's pupil-weighted IPS.

    The change is the sum of four effects: schools leaving the dataset, changes in school IPS, pupils shifting
    between schools, and schools entering the dataset.
    """
    return trends.decompose_index_change(
        SchoolData.from_folder(spark, data_dir).school_years(up_to="academie")
    )


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schools by year-over-year social band transition, including unchanged bands, entries and exits."""
    return trends.count_band_transitions(
        SchoolData.from_folder(spark, data_dir).school_years(up_to="ips_indice")
    )


def class_size_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class sizes of écoles across social bands, per académie and year.

    `class_size` is total pupils divided by total classes, so larger schools have more weight.
    """
    data = SchoolData.from_folder(spark, data_dir)
    return classes.compute_class_sizes(
        data.school_years(up_to="academie"),
        data.enrolment_years(up_to="nombre_classes"),
    )


def class_allocation_gap(
    spark: SparkSession, data_dir: str, *, ceiling: int = classes.MAX_CLASS_SIZE
) -> DataFrame:
    """Compare actual and required école class counts per year, académie and social band.

    `ceiling` is the maximum class size, halved for CP and CE1 under priority education. Shortfalls and surpluses
    are summed separately, because one school's surplus does not offset another's shortfall.
    """
    data = SchoolData.from_folder(spark, data_dir)
    enrolment = data.enrolment_years(up_to="education_prioritaire")
    return classes.compute_class_allocation(
        data.school_years(up_to="academie"), enrolment, ceiling
    )


def grade_mix_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of pupils across grades per social band, level and year."""
    data = SchoolData.from_folder(spark, data_dir)
    return classes.compute_grade_distribution(
        data.school_years(up_to="ips_indice"), data.enrolment_years(up_to="eleves_ulis")
    )


def class_changes_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the classes opened and closed each year, per académie and social band.

    `closed_while_growing` counts the écoles that lost a class although they gained pupils.
    """
    data = SchoolData.from_folder(spark, data_dir)
    return classes.compute_class_changes(
        data.school_years(up_to="academie"),
        data.enrolment_years(up_to="nombre_classes"),
    )


def cohort_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year cohort retention from each grade to the next, per social band.

    A rate above 1 indicates a net inflow of pupils to the band's schools.
    """
    data = SchoolData.from_folder(spark, data_dir)
    return classes.compute_cohort_progression(
        data.school_years(up_to="ips_indice"), data.enrolment_years(up_to="eleves_3e")
    )


def priority_education_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure priority education coverage of low-band schools and count the pupils in those not covered."""
    data = SchoolData.from_folder(spark, data_dir)
    enrolment = data.enrolment_years(up_to="education_prioritaire")
    return classes.compute_priority_coverage(
        data.school_years(up_to="academie"), enrolment
    )


def school_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map renumbered schools to their original identifier to keep time series continuous.

    An identifier succeeds one that ended the previous year with the same name and commune, unless another
    identifier makes the match ambiguous.
    """
    return continuity.build_school_lineage(
        SchoolData.from_folder(spark, data_dir).school_years(up_to="code_insee")
    )


def commune_stable_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group commune codes linked by mergers or school relocations into zones that are comparable across years.

    Two codes are linked when a school has used both, so each school belongs to a single zone across all years.
    """
    return continuity.build_stable_zones(
        SchoolData.from_folder(spark, data_dir).school_years(up_to="code_insee")
    )
