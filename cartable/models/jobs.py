"""Jobs that fit models on the raw tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartable.models import class_size, imputation, next_year, profiles
from cartable.plans.data import SchoolData
from cartable.plans.records import join_records, with_class_size

# Default as-of year for predictions, chosen so that they can be evaluated against the following year.
PREDICTION_YEAR = 2022


def class_size_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the class size of écoles on the social index, school size, sector, priority status and year.

    Returns the exact OLS coefficient of each term, or nulls if the solution is not unique.
    """
    data = SchoolData.from_folder(spark, data_dir)
    joined_df = join_records(
        data.school_years(), data.enrolment_years(up_to="education_prioritaire")
    )
    return class_size.fit_class_size_regression(with_class_size(joined_df))


def ips_effect_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how class size varies with the social index, controlling for year and location.

    Returns the slope pooled over all écoles, within communes and within schools. A slope that shrinks from one
    model to the next indicates that the association is driven by location rather than by the index.
    """
    data = SchoolData.from_folder(spark, data_dir)
    joined_df = join_records(
        data.school_years(up_to="code_insee"),
        data.enrolment_years(up_to="nombre_classes"),
    )
    return class_size.estimate_index_effect(with_class_size(joined_df))


def enrolment_forecast(
    spark: SparkSession, data_dir: str, *, year: int = PREDICTION_YEAR
) -> DataFrame:
    """Forecast each school's enrolment one year ahead from its per-grade counts, history and social index.

    The model uses no data after `year`. The following year's reported count is returned alongside the forecast.
    """
    data = SchoolData.from_folder(spark, data_dir)
    enrolled = data.enrolment_years(up_to="eleves_ulis")
    return next_year.pupil_forecast(
        data.school_years(up_to="ips_indice"), enrolled, year
    )


def class_closure_risk(
    spark: SparkSession, data_dir: str, *, year: int = PREDICTION_YEAR
) -> DataFrame:
    """Score each école's probability of losing a class next year.

    The model uses no data after `year`. `lost_class` holds the actual outcome, where known.
    """
    data = SchoolData.from_folder(spark, data_dir)
    return next_year.closure_risk(
        data.school_years(up_to="ips_indice"),
        data.enrolment_years(up_to="secteur"),
        year,
    )


def ips_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the social index for schools that lack one, so that they need not be dropped from an analysis.

    Some schools with a known index are held out of training and also scored, to measure the expected error.
    """
    data = SchoolData.from_folder(spark, data_dir)
    return imputation.impute_index(
        data.school_years(up_to="ips_indice"), data.enrolment_years()
    )


def school_profile_clusters(
    spark: SparkSession, data_dir: str, *, count: int = 6
) -> DataFrame:
    """Cluster écoles into profiles by social index, enrolment and class size, for peer comparison.

    Each école is clustered on its latest record. Profile ids are unordered.
    """
    data = SchoolData.from_folder(spark, data_dir)
    joined_df = join_records(
        data.school_years(up_to="ips_indice"),
        data.enrolment_years(up_to="nombre_classes"),
    )
    return profiles.cluster_schools(with_class_size(joined_df), count)
