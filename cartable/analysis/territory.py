"""Aggregations and comparisons per académie, département and commune."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from cartable.functions.aggregates import (
    stable_weighted_mean,
    sum_if,
    weighted_mean,
    weighted_sum,
    weighted_variance,
)
from cartable.functions.labels import is_private, is_public
from cartable.functions.rows import explode_records
from cartable.operators.copies import COPIES_COLUMN, as_counted
from cartable.operators.joins import lookup_join
from cartable.plans.standardise import COLLEGE, ECOLE

ZONE_KEYS = ("academie", "departement")
DEPARTEMENT_YEAR_KEYS = ("departement", "niveau", "annee")

# Subnational rollup levels, from coarsest to finest, mapped to their zone name columns.
ZONE_LEVELS = {
    "region": "region_academique",
    "academie": "academie",
    "departement": "departement",
}
UNKNOWN_ZONE, ALL_ZONES = "INCONNU", "TOTAL"


def aggregate_totals(silver: DataFrame, *group_keys: str) -> DataFrame:
    """Compute the silver row count, pupil total and mean IPS (not pupil-weighted) per group."""
    return (
        as_counted(silver)
        .groupBy(*group_keys)
        .agg(
            F.sum(COPIES_COLUMN).alias("row_count"),
            weighted_sum("effectifs", COPIES_COLUMN).alias("total_eleves"),
            weighted_mean("ips_indice", COPIES_COLUMN).alias("ips_moyenne"),
        )
    )


def get_zones_by_study_area(zones: DataFrame, zone_lists: DataFrame) -> DataFrame:
    """Return the zones included in each study area, labelled with its `list_name`.

    `zones` must have one row per académie and département. A zone is included if it matches a `keep` rule and
    no `drop` rule. Lists without `keep` rules get a wildcard rule, so the join remains an equi-join.
    """
    is_keep = col("list_rule") == "keep"
    wildcard = {"zone_type": "all", "zone_name": ""}
    denylists = (
        zone_lists.groupBy("list_name")
        .agg(count_if(is_keep).alias("keeps"))
        .filter(col("keeps") == 0)
    )
    rules = zone_lists.filter(col("zone_type").isin(*ZONE_KEYS)).unionByName(
        denylists.select(
            "list_name", explode_records([{"list_rule": "keep", **wildcard}])
        )
    )
    join_keys = explode_records(
        [*({"zone_type": key, "zone_name": col(key)} for key in ZONE_KEYS), wildcard]
    )
    matches = zones.select("*", join_keys).join(rules, ["zone_type", "zone_name"])
    is_included = bool_or(is_keep) & ~bool_or(col("list_rule") == "drop")
    return (
        matches.groupBy("list_name", *zones.columns)
        .agg(is_included.alias("stays"))
        .filter("stays")
        .drop("stays")
    )


def filter_by_study_area(
    df: DataFrame, zone_lists: DataFrame, list_name: str
) -> DataFrame:
    """Filter rows to the named study area, so that any report can be restricted to it."""
    area_rules = zone_lists.filter(col("list_name") == list_name)
    zones = get_zones_by_study_area(df.select(*ZONE_KEYS).distinct(), area_rules)
    return lookup_join(df, zones, ZONE_KEYS, "left_semi").select(df.columns)


def rollup_by_territory(schools: DataFrame, departements: DataFrame) -> DataFrame:
    """Roll up school counts, pupils and pupil-weighted IPS per year and level, from département to national.

    Zone names are looked up in the reference table by département code; the names in `schools` are ignored.
    """
    zone_columns = list(ZONE_LEVELS.values())
    totals_by_code = schools.groupBy("annee", "niveau", "code_departement").agg(
        count("*").alias("schools"),
        F.sum("effectifs").alias("pupils"),
        weighted_mean("ips_indice", "effectifs").alias("ips"),
    )
    enriched = totals_by_code.join(departements, "code_departement", "left").fillna(
        UNKNOWN_ZONE, zone_columns
    )
    grouping_sets = [
        ["annee", "niveau", *zone_columns[:depth]]
        for depth in range(len(zone_columns) + 1)
    ]
    rollup = enriched.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        F.sum("schools").alias("schools"),
        F.sum("pupils").alias("total_eleves"),
        weighted_mean("ips", "pupils").alias("ips_pondere"),
    )
    levels_finest_first = (
        when(isnotnull(name), level) for level, name in reversed(ZONE_LEVELS.items())
    )
    return rollup.select(
        "annee",
        "niveau",
        coalesce(*levels_finest_first, lit("national")).alias("zone_level"),
        *(coalesce(name, lit(ALL_ZONES)).alias(name) for name in zone_columns),
        "schools",
        "total_eleves",
        "ips_pondere",
    )


def get_most_disadvantaged_schools(schools: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` lowest-IPS schools per département, level and year, with the group's mean IPS.

    The rank is filtered before any other use of the window, so each task shuffles only its top rows per group.
    """
    window = Window.partitionBy(*DEPARTEMENT_YEAR_KEYS).orderBy(
        "ips_indice", desc("effectifs"), "uai"
    )
    output_columns = (
        "uai",
        "nom_etablissement",
        "nom_commune",
        "effectifs",
        "ips_indice",
    )
    ranked = schools.select(
        *DEPARTEMENT_YEAR_KEYS,
        row_number().over(window).alias("rank_no"),
        *output_columns,
    )
    group_means = schools.groupBy(*DEPARTEMENT_YEAR_KEYS).agg(
        avg("ips_indice").alias("group_ips")
    )
    return ranked.filter(col("rank_no") <= limit).join(
        group_means, list(DEPARTEMENT_YEAR_KEYS)
    )


def compute_sector_gap(schools: DataFrame) -> DataFrame:
    """Compare public and private pupil totals and pupil-weighted IPS per département, level and year."""
    sector_filters = {"public": is_public(), "private": is_private()}
    sector_metrics = schools.groupBy(*DEPARTEMENT_YEAR_KEYS).agg(
        *(
            sum_if(in_sector, "effectifs").alias(f"{name}_eleves")
            for name, in_sector in sector_filters.items()
        ),
        *(
            weighted_mean("ips_indice", when(in_sector, col("effectifs"))).alias(
                f"{name}_ips"
            )
            for name, in_sector in sector_filters.items()
        ),
    )
    pupils = col("public_eleves") + col("private_eleves")
    return sector_metrics.filter(pupils > 0).withColumns(
        {
            "ips_gap": col("private_ips") - col("public_ips"),
            "private_share": col("private_eleves") / pupils,
        }
    )


def compute_commune_segregation(schools: DataFrame) -> DataFrame:
    """Decompose each département's pupil-weighted IPS variance into between- and within-commune components."""
    communes = schools.groupBy("code_insee", *DEPARTEMENT_YEAR_KEYS).agg(
        count("*").alias("schools"),
        F.sum("effectifs").alias("pupils"),
        stable_weighted_mean("ips_indice", "effectifs").alias("ips"),
        weighted_variance("ips_indice", "effectifs").alias("variance"),
    )
    between_variance = weighted_variance("ips", "pupils")
    within_variance = weighted_mean("variance", "pupils")
    return communes.groupBy(*DEPARTEMENT_YEAR_KEYS).agg(
        F.sum("schools").alias("schools"),
        count("*").alias("communes"),
        stable_weighted_mean("ips", "pupils").alias("ips_pondere"),
        (between_variance + within_variance).alias("total_variance"),
        between_variance.alias("between_variance"),
        within_variance.alias("within_variance"),
    )


def compute_pupil_segregation(colleges: DataFrame) -> DataFrame:
    """Decompose pupil-level IPS variance per département and year into between- and within-school components."""
    between_variance = weighted_variance("ips_indice", "effectifs")
    within_variance = weighted_mean(col("ips_spread") ** 2, "effectifs")
    return colleges.groupBy("departement", "annee").agg(
        count("*").alias("colleges"),
        F.sum("effectifs").alias("total_eleves"),
        between_variance.alias("between_variance"),
        within_variance.alias("within_variance"),
        try_divide(between_variance, between_variance + within_variance).alias(
            "segregation_index"
        ),
    )


def compute_level_gap(schools: DataFrame) -> DataFrame:
    """Compare écoles and collèges per commune and year, using the most frequent spelling of the commune name."""
    filters = {level: col("niveau") == level for level in (ECOLE, COLLEGE)}
    aggregates = {
        **{f"{level}s": count_if(cond) for level, cond in filters.items()},
        **{
            f"{level}_eleves": sum_if(cond, "effectifs")
            for level, cond in filters.items()
        },
        **{
            f"{level}_ips": sum_if(cond, col("ips_indice") * col("effectifs"))
            for level, cond in filters.items()
        },
    }
    totals_by_spelling = (
        schools.filter(col("code_insee") != "")
        .groupBy("code_insee", "annee", "nom_commune")
        .agg(
            count("*").alias("uses"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    communes = totals_by_spelling.groupBy("code_insee", "annee").agg(
        F.min(struct(-col("uses"), "nom_commune"))["nom_commune"].alias("nom_commune"),
        *(F.sum(name).alias(name) for name in aggregates),
    )
    means = {
        f"{level}_ips": try_divide(f"{level}_ips", f"{level}_eleves")
        for level in filters
    }
    return communes.withColumns(means).withColumn(
        "ips_ratio", try_divide("college_ips", "ecole_ips")
    )
