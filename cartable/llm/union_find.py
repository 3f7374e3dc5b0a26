"""Connected components, computed with union-find within each task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from cartable.llm.tasks import chunk_by_weight, map_rows
from cartable.operators.graph import connected_components

UNION_FIND_BATCH_SIZE = 500_000


def find_connected_components(
    edges: DataFrame, batch_size: int = UNION_FIND_BATCH_SIZE
) -> DataFrame:
    """Map each non-root `node` to `root`, the smallest node in its component, given materialised edges (`a`, `b`).

    Union-find reduces each batch of `batch_size` edges to a flat forest, which bounds task memory. If there are
    several batches, their forests are merged with joins.
    """

    def build_forests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in chunk_by_weight(rows, lambda _: 1, batch_size):
            yield from _run_union_find(chunk)

    edges = edges.select("a", "b")
    if edges.count() <= batch_size:
        return map_rows(edges.coalesce(1), build_forests, "node long, root long")
    return connected_components(map_rows(edges, build_forests, "a long, b long"))


def _run_union_find(edges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        path = []
        while node in parents:
            path.append(node)
            node = parents[node]
        parents.update(dict.fromkeys(path, node))
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return [(node, find_root(node)) for node in parents]
