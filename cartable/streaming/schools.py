"""Streaming updates that extend the school dimension with schools from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cartable.operators.cleaning import drop_incomplete_rows
from cartable.plans.gold import DIM_ECOLE, dimension_table
from cartable.plans.standardise import RECORD_COLUMNS
from cartable.sources.keyed_table import (
    PENDING_CHANGES_SUFFIX,
    KeyedTable,
    choose_bucket_count,
    get_stored_bucket_count,
)
from cartable.sources.lakehouse import Lakehouse
from cartable.streaming.batches import start_foreach_batch
from cartable.updates.feed import UPSERT, deduplicate_messages, parse_messages

LIVE_DIMENSION_TABLE = "gold_live_dim_ecole"
SEED_TABLE = dimension_table(DIM_ECOLE)
CANDIDATES_TABLE = "state_feed_schools"


def follow_schools(
    lakehouse: Lakehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Add schools from complete upserts to a live dimension, with the time each was first received.

    The dimension is stored in two parts: `gold_dim_ecole` and the candidate schools from the feed. Each batch merges
    into the candidates without scanning the gold table. The `gold_live_dim_ecole` view unions the two, so it reflects
    every gold rebuild and every delivery.
    """
    num_buckets = get_stored_bucket_count(
        lakehouse, CANDIDATES_TABLE
    ) or choose_bucket_count(lakehouse.read(SEED_TABLE).count())
    candidates = KeyedTable(
        lakehouse,
        CANDIDATES_TABLE,
        DIM_ECOLE.columns,
        ("first_received_at",),
        (),
        num_buckets,
        keep=F.min,
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        candidates.merge(_extract_candidate_schools(batch))
        publish_live_dimension(lakehouse)

    publish_live_dimension(lakehouse)
    return start_foreach_batch(
        lakehouse, LIVE_DIMENSION_TABLE, messages, process_batch, every
    )


def publish_live_dimension(lakehouse: Lakehouse) -> DataFrame:
    """Register and return the view. `first_received_at` is null for schools in gold, even if also in the feed."""
    columns_sql = ", ".join(DIM_ECOLE.columns)
    timestamp_exprs = {SEED_TABLE: "CAST(NULL AS TIMESTAMP_NTZ)"}
    timestamp_exprs |= {
        table: "first_received_at"
        for table in (CANDIDATES_TABLE, CANDIDATES_TABLE + PENDING_CHANGES_SUFFIX)
        if lakehouse.exists(table)
    }
    subqueries = (
        f"SELECT {columns_sql}, {expr} AS offered_at FROM {lakehouse.full_name(name)}"
        for name, expr in timestamp_exprs.items()
    )
    lakehouse.spark.sql(
        f"""CREATE OR REPLACE VIEW {lakehouse.full_name(LIVE_DIMENSION_TABLE)} AS
        SELECT {columns_sql}, if(count(offered_at) = count(*), min(offered_at), NULL) AS first_received_at
        FROM ({" UNION ALL ".join(subqueries)}) GROUP BY {columns_sql}"""
    )
    return lakehouse.read(LIVE_DIMENSION_TABLE)


def _extract_candidate_schools(messages: DataFrame) -> DataFrame:
    upserts = parse_messages(deduplicate_messages(messages.filter(col("op") == UPSERT)))
    complete_upserts = drop_incomplete_rows(upserts, ["niveau", *RECORD_COLUMNS])
    return complete_upserts.select(
        *DIM_ECOLE.columns, col("received_at").alias("first_received_at")
    )
