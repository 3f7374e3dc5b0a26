"""Distribution statistics for the social position index (IPS)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from cartable.functions.aggregates import sum_if, weighted_variance
from cartable.functions.labels import SOCIAL_BAND_THRESHOLDS, SOCIAL_BANDS, is_private
from cartable.functions.rows import all_not_null, explode_records
from cartable.operators.copies import COPIES_COLUMN, as_counted
from cartable.operators.joins import lookup_join
from cartable.operators.ranks import exact_quantile, with_cumulative_weight
from cartable.operators.sketches import estimate_distinct_counts
from cartable.plans.gold import enrich
from cartable.plans.records import OUTPUT_KEY_COLUMNS, join_records

LEVEL_YEAR_KEYS = ("niveau", "annee")
QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# The relative rank error of approximate deciles is at most 1 / DECILE_ACCURACY.
DECILE_ACCURACY = 1_000

# A school counts as poor when its IPS is below the upper bound of the low band.
POVERTY_LINE = SOCIAL_BAND_THRESHOLDS[0]


def compute_band_shares(silver: DataFrame) -> DataFrame:
    """Compute row and pupil counts and shares for each of the three social bands within each académie."""
    pupils = col("effectifs") * col(COPIES_COLUMN)

    def build_band_metrics(band: str) -> dict[str, object]:
        in_band = col("categorie_ips") == band
        return {
            "categorie_ips": band,
            "row_count": sum_if(in_band, COPIES_COLUMN),
            "total_eleves": sum_if(in_band, pupils),
            "row_share": sum_if(in_band, COPIES_COLUMN) / F.sum(COPIES_COLUMN),
            "pupil_share": try_divide(sum_if(in_band, pupils), F.sum(pupils)),
        }

    return (
        enrich(as_counted(silver))
        .groupBy("academie")
        .agg(explode_records(map(build_band_metrics, SOCIAL_BANDS)))
    )


def compute_quantiles(silver: DataFrame) -> DataFrame:
    """Compute exact IPS percentiles (10, 25, 50, 75, 90) and the sample standard deviation per académie."""
    histogram = (
        as_counted(silver)
        .groupBy("academie", "ips_indice")
        .agg(F.sum(COPIES_COLUMN).alias(COPIES_COLUMN))
    )
    row_count = F.sum(COPIES_COLUMN)
    sample_variance = weighted_variance("ips_indice", COPIES_COLUMN) * try_divide(
        row_count, row_count - 1
    )
    return (
        with_cumulative_weight(histogram, ["academie"], "ips_indice", COPIES_COLUMN)
        .groupBy("academie")
        .agg(
            row_count.alias("row_count"),
            *(
                exact_quantile("ips_indice", probability).alias(name)
                for name, probability in QUANTILES.items()
            ),
            sqrt(sample_variance).alias("ips_stddev"),
        )
    )


def estimate_deciles(ips_records: DataFrame) -> DataFrame:
    """Estimate the nine IPS deciles per level and school year, using a quantile sketch to avoid a sort."""
    boundaries = percentile_approx(
        "ips_indice", [decile / 10 for decile in range(1, 10)], DECILE_ACCURACY
    )
    group_keys = ("niveau", "rentree_scolaire")
    estimates = (
        ips_records.filter(all_not_null(["rentree_scolaire", "ips_indice"]))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            posexplode(boundaries).alias("place", "ips_estimate"),
        )
    )
    return estimates.select(
        *group_keys, (col("place") + 1).alias("decile"), "row_count", "ips_estimate"
    )


def estimate_school_counts(silver: DataFrame) -> DataFrame:
    """Estimate distinct counts of school names and identifiers, per académie and nationally."""
    columns_by_alias = {"approx_names": "nom_etablissement", "approx_uais": "uai"}
    is_national = col("is_total")
    return estimate_distinct_counts(silver, "academie", columns_by_alias).select(
        when(is_national, "national").otherwise("academie").alias("zone_level"),
        when(is_national, "TOTAL").otherwise(col("academie")).alias("academie"),
        *columns_by_alias,
    )


def compute_decile_profile(schools: DataFrame) -> DataFrame:
    """Compute school size, IPS range and private-sector share per national IPS decile. Ties share a decile."""
    histogram = schools.groupBy(*LEVEL_YEAR_KEYS, "ips_indice").agg(
        count("*").alias("schools"),
        F.sum("effectifs").alias("pupils"),
        sum_if(is_private(), "effectifs").alias("private_pupils"),
    )
    decile = expr("1 + 10 * weight_below div weight_total").cast("int")
    return (
        with_cumulative_weight(histogram, LEVEL_YEAR_KEYS, "ips_indice", "schools")
        .groupBy(*LEVEL_YEAR_KEYS, decile.alias("decile"))
        .agg(
            F.sum("schools").alias("schools"),
            F.sum("pupils").alias("total_eleves"),
            (F.sum("pupils") / F.sum("schools")).alias("mean_size"),
            F.min("ips_indice").alias("ips_min"),
            F.max("ips_indice").alias("ips_max"),
            (F.sum("private_pupils") / F.sum("pupils")).alias("private_share"),
        )
    )


def compute_poverty_metrics(schools: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Add two poverty metrics and the official priority status to each school's yearly record.

    `poverty_index` is relative: the percentage of pupils in the same level and year who attend a school with
    a higher IPS, with ties weighted by half. It ranges from 0 to 100 with a pupil-weighted mean of 50, so years
    stay comparable when the IPS is rescaled. `poverty_gap` is absolute: the IPS shortfall below the poverty
    line, as a fraction of that line.
    """
    join_keys = (*LEVEL_YEAR_KEYS, "ips_indice")
    histogram = schools.groupBy(*join_keys).agg(F.sum("effectifs").alias("pupils"))
    pupils_above = col("weight_total") - col("weight_below") - col("pupils") / 2
    poverty_lookup = with_cumulative_weight(
        histogram, LEVEL_YEAR_KEYS, "ips_indice", "pupils"
    ).select(
        *join_keys,
        (100 * pupils_above / col("weight_total")).alias("poverty_index"),
        greatest(1 - col("ips_indice") / POVERTY_LINE, lit(0.0)).alias("poverty_gap"),
    )
    schools_with_status = join_records(
        schools, enrolment.select(*OUTPUT_KEY_COLUMNS, "education_prioritaire"), "left"
    )
    return lookup_join(schools_with_status, poverty_lookup, join_keys).select(
        *schools.columns, "education_prioritaire", "poverty_index", "poverty_gap"
    )
