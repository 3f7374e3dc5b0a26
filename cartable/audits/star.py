"""Star schema audits that detect dimension joins that would silently drop or duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, count_if

from cartable.functions.aggregates import sum_if, weighted_sum
from cartable.functions.rows import all_of, all_not_null, explode_records
from cartable.operators.copies import COPIES_COLUMN, as_counted
from cartable.plans.gold import DIM_ECOLE, DIMENSIONS, FACT_COLUMNS, enrich


def audit_join_losses(index: DataFrame) -> DataFrame:
    """Count the rows and pupils that each dimension join, and `all` combined, would drop from unfiltered input.

    A row is dropped when a join key column is null, so a single scan gives the counts without running the joins.
    """
    match_conditions = {
        dimension.name: all_not_null(dimension.columns) for dimension in DIMENSIONS
    }
    member_keys = {
        dimension.name: array(*(col(name).cast("string") for name in dimension.columns))
        for dimension in DIMENSIONS
    }
    match_conditions["all"] = all_of(match_conditions.values())
    dimension_refs = explode_records(
        {"dimension": name, "member": member_keys.get(name), "matched": is_matched}
        for name, is_matched in match_conditions.items()
    )
    counts_per_member = (
        enrich(index)
        .select("effectifs", dimension_refs)
        .groupBy("dimension", "member", "matched")
        .agg(count("*").alias("rows"), F.sum("effectifs").alias("pupils"))
    )

    def build_metrics(name: str) -> dict[str, object]:
        in_dimension = col("dimension") == name
        is_matched = col("matched")
        return {
            "dimension_name": name,
            "dimension_rows": count_if(in_dimension) if name in member_keys else None,
            "matched_rows": sum_if(in_dimension & is_matched, "rows"),
            "lost_rows": sum_if(in_dimension & ~is_matched, "rows"),
            "lost_pupils": sum_if(in_dimension & ~is_matched, "pupils"),
        }

    return counts_per_member.agg(explode_records(map(build_metrics, match_conditions)))


def find_ambiguous_links(silver: DataFrame) -> DataFrame:
    """Find schools whose fact rows a report would overcount because the fact table has no sector to join on."""
    join_key = [name for name in DIM_ECOLE.columns if name in FACT_COLUMNS]
    counts_per_key = (
        as_counted(silver)
        .groupBy(*join_key)
        .agg(
            count_distinct("secteur").alias("dimension_rows"),
            F.sum(COPIES_COLUMN).alias("fact_rows"),
            weighted_sum("effectifs", COPIES_COLUMN).alias("total_eleves"),
        )
    )
    overcount = col("total_eleves") * (col("dimension_rows") - 1)
    return counts_per_key.filter(col("dimension_rows") > 1).withColumn(
        "overcounted_eleves", overcount
    )
