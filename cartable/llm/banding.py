"""Group similar sets from MinHash signatures using LSH banding, exact verification and connected components.

Candidate pairs are never enumerated. Identical sets are deduplicated first. Sets that share a band are assigned to
blocks of bounded size, where they are compared exactly and only the edges that merge two components are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartable.llm.corpus import prepare_join_side, filter_duplicated_values
from cartable.llm.hashing import generate_odd_multipliers, mix64
from cartable.llm.tasks import chunk_by_weight, map_rows
from cartable.llm.union_find import find_connected_components
from cartable.operators.joins import lookup_join
from cartable.sources.scratch import materialise

BLOCK_SHINGLES = 1 << 19
# Fixed weight added to each set's shingle count, which bounds the number of tiny sets in a block.
SET_OVERHEAD = 128


@dataclass(frozen=True)
class LSHBands:
    count: int
    rows: int

    @classmethod
    def tuned(cls, num_hashes: int, similarity: float, recall: float) -> LSHBands:
        """Return the most selective banding of at most `num_hashes` hashes that reaches `recall` at `similarity`."""
        for rows in range(num_hashes, 0, -1):
            for count in range(1, num_hashes // rows + 1):
                if cls(count, rows).collision_chance(similarity) >= recall:
                    return cls(count, rows)
        raise ValueError(
            f"{num_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.count

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per band for each signature."""
        num_hashes = self.count * self.rows
        values = mix64(
            signatures[:, :num_hashes] + generate_odd_multipliers(num_hashes, seed=1)
        )
        return values.reshape(-1, self.count, self.rows).sum(axis=2).view(np.int64)


def find_similar_groups(
    sketches: DataFrame,
    load_shingle_sets: Callable[[DataFrame], DataFrame],
    similarity: float,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the rows of `sketches` that are similar to another row, with their component id as `root`.

    `sketches` must be materialised and have a unique `node`, the set's `size` and `digest`, and its `buckets`.
    `load_shingle_sets` takes a subset of those rows and returns their `node` and `shingles` (the set's 64-bit hashes
    as bytes), so only colliding sets are ever shuffled.
    """
    digest_groups = sketches.groupBy("digest").agg(
        F.min("node").alias("original"), F.count("*").alias("copies")
    )
    duplicates = prepare_join_side(
        lookup_join(sketches, digest_groups.filter("copies > 1"), ["digest"]).select(
            "node", "original"
        )
    )
    deduplicated = sketches.join(
        duplicates.filter("node != original"), "node", "left_anti"
    )

    cells = _build_candidate_cells(deduplicated)
    candidates = sketches.join(
        prepare_join_side(cells.select("node").distinct()), "node", "left_semi"
    )
    shingle_sets = materialise(load_shingle_sets(candidates).dropDuplicates(["node"]))
    members = materialise(cells.join(candidates.select("node", "size"), "node"))
    roots = _find_verified_components(
        members,
        shingle_sets,
        Fraction(similarity).limit_denominator(10_000),
        block_shingles,
    )

    components = roots.union(roots.select("root", "root").distinct())
    duplicate_roots = duplicates.join(
        roots.toDF("original", "root"), "original", "left"
    )
    assignments = components.union(
        duplicate_roots.select("node", coalesce("root", "original"))
    ).distinct()
    return sketches.join(prepare_join_side(assignments), "node")


def _build_candidate_cells(sketches: DataFrame) -> DataFrame:
    """Group candidates for comparison: buckets with the same minimum node form one `cell`, keyed by that node.

    Near duplicates collide in most bands, so this compares them once or twice instead of once per band.
    """
    entries = sketches.select("node", explode("buckets").alias("bucket"))
    collisions = materialise(filter_duplicated_values(entries, "bucket"))
    bucket_cells = collisions.groupBy("bucket").agg(F.min("node").alias("cell"))
    return materialise(
        lookup_join(collisions, bucket_cells, ["bucket"])
        .select("cell", "node")
        .distinct()
    )


def _find_verified_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Find the connected components of all edges within cells, verifying within blocks first and then across them."""
    members = members.withColumn("weight", col("size") + SET_OVERHEAD)
    block_counts = members.groupBy("cell").agg(
        _count_blocks(F.sum("weight"), block_shingles).alias("blocks")
    )
    split_cells = prepare_join_side(block_counts.filter("blocks > 1"))
    intra_block_edges = _find_verified_edges(
        _build_intra_block_tiles(members, split_cells), shingle_sets, threshold
    )
    roots = prepare_join_side(find_connected_components(intra_block_edges))
    if split_cells.isEmpty():
        return roots
    candidates = _prune_candidates(
        members.join(split_cells, "cell", "left_semi"), shingle_sets, threshold
    )
    cross_block_edges = _find_verified_edges(
        _tiles_across_blocks(candidates, roots, block_shingles), shingle_sets, threshold
    )
    return prepare_join_side(
        find_connected_components(intra_block_edges.union(cross_block_edges))
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members that have too many unshared shingles to reach the similarity threshold.

    Texts that only share a common passage collide in large numbers. This filters them out in linear time.
    """

    def find_shingle_owners(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each chunk's distinct shingles and the only node that contains each one, or -1 if it is shared."""
        for chunk in chunk_by_weight(
            rows, lambda row: len(row[1]) // 8, BLOCK_SHINGLES
        ):
            nodes, buffers = zip(*chunk)
            hashes = np.frombuffer(b"".join(buffers), np.int64)
            unique_hashes, first_indices, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            yield unique_hashes, np.where(
                counts == 1,
                np.repeat(nodes, [len(buffer) // 8 for buffer in buffers])[
                    first_indices
                ],
                -1,
            )

    chunk_owners = map_rows(
        shingle_sets.join(members, "node", "left_semi"),
        find_shingle_owners,
        "shingle array<long>, node array<long>",
    )
    by_shingle = chunk_owners.select(inline(arrays_zip("shingle", "node"))).groupBy(
        "shingle"
    )
    unshared = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("chunks")
    ).filter("chunks = 1 AND node >= 0")
    shared_count = col("size") - coalesce("count", lit(0))
    can_match = (
        shared_count * threshold.denominator
        >= col("size").cast("long") * threshold.numerator
    )
    return materialise(
        members.join(unshared.groupBy("node").count(), "node", "left")
        .filter(can_match)
        .drop("count")
    )


def _count_blocks(weight: Column, block_shingles: int) -> Column:
    return ceil(weight / block_shingles).cast("int")


def _spread(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks).cast("int")


def _build_intra_block_tiles(members: DataFrame, split_cells: DataFrame) -> DataFrame:
    """Build one tile per block. A cell's minimum node is in every block, so its near duplicates merge in linear time."""
    num_blocks = coalesce("blocks", lit(1))
    all_blocks = sequence(lit(0), num_blocks - 1)
    target_blocks = when(col("node") == col("cell"), all_blocks).otherwise(
        array(_spread(num_blocks))
    )
    assignments = members.join(split_cells, "cell", "left").select(
        "cell", "node", explode(target_blocks).alias("block")
    )
    return assignments.withColumns({"other_block": col("block"), "root": col("node")})


def _tiles_across_blocks(
    members: DataFrame, roots: DataFrame, block_shingles: int
) -> DataFrame:
    """Build the block pairs that may still add an edge: all except those within the cell's largest component."""
    with_roots = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    groups = with_roots.groupBy("cell", "root").agg(F.sum("weight").alias("weight"))
    layout = groups.groupBy("cell").agg(
        F.max(struct("weight", "root"))["root"].alias("main"),
        _count_blocks(F.max("weight"), block_shingles).alias("inner"),
        _count_blocks(F.sum("weight") - F.max("weight"), block_shingles).alias("outer"),
    )
    inner = col("inner")
    outer = col("outer")
    in_main = col("root") == col("main")
    block = when(in_main, outer + _spread(inner)).otherwise(_spread(outer))
    other_blocks = sequence(lit(0), when(in_main, outer).otherwise(outer + inner) - 1)
    return with_roots.join(prepare_join_side(layout.filter(outer > 0)), "cell").select(
        "cell",
        "node",
        "root",
        block.alias("block"),
        explode(other_blocks).alias("other_block"),
    )


def _find_verified_edges(
    tiles: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, low, high), members in groupby(rows, lambda row: row[:3]):
            nodes, roots, blocks, shingles = zip(*(row[3:] for row in members))
            ranks = np.arange(len(nodes)) if low == high else np.array(blocks)
            for src, dst in _find_spanning_edges(
                shingles, np.array(roots), ranks, threshold
            ):
                yield nodes[src], nodes[dst]

    tile_keys = ["cell", "low", "high"]
    tile_shingles = tiles.join(shingle_sets, "node").select(
        "cell",
        least("block", "other_block").alias("low"),
        greatest("block", "other_block").alias("high"),
        *("node", "root", "block", "shingles"),
    )
    return materialise(
        map_rows(
            tile_shingles.repartition(*tile_keys).sortWithinPartitions(*tile_keys),
            verify_partition,
            "a long, b long",
        )
    )


def _find_spanning_edges(
    shingles: tuple[bytes, ...],
    groups: np.ndarray,
    ranks: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Compare each set with the higher-ranked sets outside its group, and yield the edges that merge two groups."""
    sizes = np.array([len(buffer) // 8 for buffer in shingles])
    hashes = np.frombuffer(b"".join(shingles), np.uint64)
    _, shingle_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    # A shingle unique to one set cannot be in any intersection, and a set with too many of those cannot match.
    shared_ids = [
        ids[counts[ids] > 1] for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
    ]
    shared_counts = np.array([len(ids) for ids in shared_ids])

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    mask = np.zeros(len(counts), np.int32)
    for i in np.flatnonzero(meets_threshold(shared_counts, sizes + shared_counts)):
        can_match = meets_threshold(
            np.minimum(shared_counts, shared_counts[i]), sizes + sizes[i]
        )
        candidates = np.flatnonzero(
            can_match & (ranks > ranks[i]) & (groups != groups[i])
        )
        if not len(candidates):
            continue
        mask[shared_ids[i]] = 1
        hits = mask[np.concatenate([shared_ids[j] for j in candidates.tolist()])]
        mask[shared_ids[i]] = 0
        overlap = np.add.reduceat(
            hits,
            np.cumsum(shared_counts[candidates]) - shared_counts[candidates],
            dtype=np.int64,
        )
        for j in candidates[meets_threshold(overlap, sizes[candidates] + sizes[i])]:
            if groups[j] != groups[i]:
                groups[groups == groups[j]] = groups[i]
                yield i, j
