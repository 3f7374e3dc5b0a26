"""Graph traversal to any depth. Each iteration is materialised, so a lost executor costs at most one iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from cartable.operators.joins import lookup_join
from cartable.sources.scratch import materialise

# Three jumps per iteration shorten paths by a factor of four; MAX_ITERATIONS covers any depth that fits in an int.
POINTER_JUMPS_PER_ITERATION = 3
MAX_ITERATIONS = 15


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with its `root` and distance in `hops`, given a forest of `node` -> `parent` edges.

    Uses pointer jumping: each node repeatedly replaces its furthest known ancestor with that ancestor's own,
    so the number of iterations is logarithmic in the depth. Root nodes are excluded from the result.
    """
    ancestors_df = materialise(
        edges_df.select(
            "node",
            col("parent").alias("root"),
            lit(1).alias("hops"),
            lit(False).alias("settled"),
        )
    )
    for _ in range(MAX_ITERATIONS):
        lookup_df = ancestors_df.toDF("root", "next_root", "next_hops", "next_settled")
        active_df = ancestors_df.filter(~col("settled"))
        for _ in range(POINTER_JUMPS_PER_ITERATION):
            active_df = lookup_join(active_df, lookup_df, ["root"], "left").select(
                "node",
                coalesce("next_root", "root").alias("root"),
                (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
                coalesce("next_settled", lit(True)).alias("settled"),
            )
        ancestors_df = materialise(
            ancestors_df.filter("settled").unionByName(active_df)
        )
        if ancestors_df.filter(~col("settled")).isEmpty():
            return ancestors_df.drop("settled")
    raise ValueError("the links hold a cycle")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with `root`, the smallest node in its component, given edges between `a` and `b`.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees into their roots,
    which at least halves the remaining nodes every two iterations. Root nodes are excluded from the result.
    """
    edges_df = _materialise_canonical_edges(edges_df)
    labels_df = None
    while True:
        parents_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots_df = find_roots(parents_df).drop("hops")
        labels_df = (
            roots_df
            if labels_df is None
            else _replace_nodes_with_roots(labels_df, "root", roots_df).unionByName(
                roots_df
            )
        )
        edges_df = _materialise_canonical_edges(
            _replace_nodes_with_roots(
                _replace_nodes_with_roots(edges_df, "a", roots_df), "b", roots_df
            )
        )
        if edges_df.isEmpty():
            return labels_df.select("node", "root")


def _materialise_canonical_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, then deduplicate and materialise."""
    valid_df = edges_df.filter(col("a") != col("b"))
    return materialise(
        valid_df.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        ).distinct()
    )


def _replace_nodes_with_roots(
    df: DataFrame, node_col: str, roots_df: DataFrame
) -> DataFrame:
    joined_df = lookup_join(df, roots_df.toDF(node_col, "_root"), [node_col], "left")
    return joined_df.withColumn(node_col, coalesce("_root", node_col)).drop("_root")
