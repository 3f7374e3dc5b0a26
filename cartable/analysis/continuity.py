"""Stable identifiers across school renumbering and commune mergers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from cartable.functions.aggregates import sum_if
from cartable.functions.rows import explode_records
from cartable.operators.graph import find_roots, connected_components
from cartable.operators.joins import lookup_join
from cartable.plans.records import SCHOOL_KEY
from cartable.sources.scratch import materialise


def build_school_lineage(schools: DataFrame) -> DataFrame:
    """Map each school identifier to its original identifier, with the hop count and the original's first year.

    One identifier succeeds another when it starts the year after the other ends, with the same name and
    commune, and no other identifier ends or starts at that transition. Counting start and end events per
    transition avoids a self-join on school name.
    """
    snapshot = struct("annee", "code_insee", "nom_etablissement")
    spans = materialise(
        schools.groupBy(*SCHOOL_KEY).agg(
            F.min(snapshot).alias("first"), F.max(snapshot).alias("last")
        )
    )
    identifier = struct("uai", "niveau", col("first.annee").alias("since")).alias(
        "node"
    )
    start_event = {"starts": True, "handover": col("first")}
    end_event = {
        "starts": False,
        "handover": col("last").withField("annee", col("last.annee") + 1),
    }
    is_start = col("starts")
    transitions = (
        spans.select("niveau", identifier, explode_records([start_event, end_event]))
        .groupBy(
            "handover.code_insee",
            "handover.nom_etablissement",
            "handover.annee",
            "niveau",
        )
        .agg(
            ((count_if(is_start) == 1) & (count_if(~is_start) == 1)).alias("is_clear"),
            F.max(when(is_start, col("node"))).alias("node"),
            F.max(when(~is_start, col("node"))).alias("parent"),
        )
    )
    origin = coalesce("root", "node")
    return (
        spans.select(identifier)
        .join(find_roots(transitions.filter("is_clear")), "node", "left")
        .select(
            "node.niveau",
            "node.uai",
            origin["uai"].alias("origin_uai"),
            coalesce("hops", lit(0)).alias("hops"),
            origin["since"].alias("origin_annee"),
        )
    )


def build_stable_zones(schools: DataFrame) -> DataFrame:
    """Map each commune code to its zone: the connected component of codes linked by a shared school.

    Each of a school's codes gets an edge to its minimum code, which connects them without generating every pair.
    Each school is counted once, under that minimum code.
    """
    # A school has one record per year, so the size of collect_set is bounded by the number of years.
    codes = (
        schools.filter(col("code_insee") != "")
        .groupBy(*SCHOOL_KEY)
        .agg(collect_set("code_insee").alias("codes"))
    )
    edges = (
        codes.select(explode("codes").alias("a"), array_min("codes").alias("b"))
        .groupBy("a", "b")
        .count()
    )
    edges = materialise(edges)
    communes = edges.groupBy(col("a").alias("node")).agg(
        sum_if(col("a") == col("b"), "count").alias("schools")
    )
    mapping = communes.join(connected_components(edges), "node", "left").select(
        col("node").alias("code_insee"),
        coalesce("root", "node").alias("zone_code"),
        "schools",
    )
    zones = mapping.groupBy("zone_code").agg(
        count("*").alias("zone_communes"), F.sum("schools").alias("zone_schools")
    )
    return lookup_join(mapping, zones, ["zone_code"]).select(
        "code_insee", "zone_code", "zone_communes", "zone_schools"
    )
