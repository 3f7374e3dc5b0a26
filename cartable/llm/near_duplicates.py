"""Near-duplicate document detection using SuperMinHash signatures (Ertl, 2017)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from cartable.llm.banding import BLOCK_SHINGLES, LSHBands, find_similar_groups
from cartable.llm.corpus import (
    KEY_SCHEMA,
    prepare_join_side,
    select_keyed_texts,
    row_key,
    join_texts,
    exclude_keys,
)
from cartable.llm.hashing import (
    generate_odd_multipliers,
    mix64,
    shingle_set,
    hash_words,
)
from cartable.llm.tasks import chunk_by_weight, map_rows
from cartable.sources.scratch import materialise

SHINGLE_BATCH_SIZE = 1 << 16
EMPTY_SLOT = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Each document is a set of ASCII-lowercased shingles of `shingle_words` words; a shorter text is a single shingle.
    Two documents match if their Jaccard similarity is at least `similarity`. A pair exactly at the threshold becomes
    a candidate with probability at least `recall`, and more similar pairs with higher probability.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 256
    recall: float = 0.999999
    block_shingles: int = BLOCK_SHINGLES


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the minimum id in the row's connected component, and `kept` is true if the row has that id.
    Every match is verified on the full shingle sets. Text that is null or has no words never matches. Duplicate rows
    get the same result. A null id is never the minimum, so such a row is kept only if all ids in its group are null.
    """
    sketches, members = _sketch_and_group(docs, config)
    min_ids = prepare_join_side(
        members.groupBy("root").agg(F.min("key.doc_id").alias("least_id"))
    )
    components = prepare_join_side(
        members.join(min_ids, "root").select("node", "least_id")
    )
    component_id = coalesce("least_id", "key.doc_id")
    return sketches.join(components, "node", "left").select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("key.doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the minimum id, even if that row is duplicated.

    Rows with no words belong to no group and are all retained.
    """
    _, members = _sketch_and_group(docs, config)
    key_counts = materialise(members.groupBy("root", "key").count())
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    keys_to_keep = prepare_join_side(
        key_counts.groupBy("root").agg(min_key.alias("key")).select("key")
    )
    keys_to_drop = key_counts.join(keys_to_keep, "key", "left_anti").select("key")
    duplicate_keys = prepare_join_side(
        key_counts.filter("count > 1")
        .join(keys_to_keep, "key", "left_semi")
        .select("key")
    )

    deduplicated_df = docs.join(
        duplicate_keys, row_key() == duplicate_keys["key"], "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return exclude_keys(docs, keys_to_drop.union(duplicate_keys)).union(deduplicated_df)


def assign_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `key` and cluster id (`family`). All texts with no words share one cluster."""
    sketches, members = _sketch_and_group(docs, config)
    cluster_id = when(col("size") == 0, -1).otherwise(coalesce("root", "node"))
    return sketches.join(
        prepare_join_side(members.select("node", "root")), "node", "left"
    ).select("key", cluster_id.alias("family"))


def super_minhash(sets: Sequence[np.ndarray], num_hashes: int) -> np.ndarray:
    """Compute a SuperMinHash signature for each non-empty set of 64-bit elements.

    Each element generates its own permutation of the signature slots, with a candidate value between j and j + 1 for
    the slot of rank j. One element cannot have low values in many slots, so estimates have lower variance than with
    independent hashes. A set exits early once all its slots are filled, because later ranks only give higher values.
    """
    signatures = np.full((len(sets), num_hashes), EMPTY_SLOT)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    elements = np.concatenate(sets)
    for rank, seed in enumerate(generate_odd_multipliers(num_hashes, seed=2)):
        hashes = mix64(elements + seed)
        slots = swap_indices = rank + (
            (hashes >> 32) * np.uint64(num_hashes - rank) >> 32
        ).astype(np.intp)
        if rank:
            slots = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_ids * num_hashes + slots,
            np.uint64(rank << 32) | hashes & 0xFFFFFFFF,
        )
        is_active = (signatures.max(axis=1) == EMPTY_SLOT)[set_ids]
        set_ids, elements = set_ids[is_active], elements[is_active]
        if not len(set_ids):
            break
        if rank:
            row_offsets = row_offsets[is_active]
        else:
            # Allocate Fisher-Yates state only for elements that are still active; large sets finish in one round.
            permutations = np.tile(
                np.arange(num_hashes, dtype=np.min_scalar_type(num_hashes - 1)),
                len(set_ids),
            )
            row_offsets = np.arange(len(set_ids)) * num_hashes
            permutations[row_offsets + swap_indices[is_active]] = 0
    return signatures


def _sketch_and_group(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches of all rows, and the sketches of group members with their group's `root`."""
    bands = LSHBands.tuned(config.hashes, config.similarity, config.recall)
    multipliers = generate_odd_multipliers(config.shingle_words)

    def compute_shingles(text: bytes) -> np.ndarray:
        return shingle_set(hash_words(text), multipliers)

    def compute_sketches(rows: Iterator[tuple]) -> Iterator[tuple]:
        keyed_sets = ((key, compute_shingles(text)) for key, text in rows)
        for chunk in chunk_by_weight(
            keyed_sets, lambda pair: len(pair[1]) + 32, SHINGLE_BATCH_SIZE
        ):
            keys, sets = zip(*chunk)
            for key, shingles, buckets in zip(
                keys, sets, bands.buckets(super_minhash(sets, config.hashes))
            ):
                yield key, len(shingles), xxh3_128_digest(shingles), buckets

    def load_shingle_sets(candidates: DataFrame) -> DataFrame:
        return map_rows(
            join_texts(docs, candidates.select("key", "node")).select("node", "text"),
            lambda rows: (
                (node, compute_shingles(text).tobytes()) for node, text in rows
            ),
            "node long, shingles binary",
        )

    sketch_rows = map_rows(
        select_keyed_texts(docs),
        compute_sketches,
        f"{KEY_SCHEMA}, size long, digest binary, buckets array<long>",
    )
    sketches = materialise(
        sketch_rows.withColumn("node", monotonically_increasing_id())
    )
    return sketches, find_similar_groups(
        sketches.filter("size > 0"),
        load_shingle_sets,
        config.similarity,
        config.block_shingles,
    )
