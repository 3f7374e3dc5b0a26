"""Deduplicate paragraphs, and passages within paragraphs, across a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from cartable.llm.banding import BLOCK_SHINGLES, LSHBands, find_similar_groups
from cartable.llm.corpus import KEY_SCHEMA, select_keyed_texts, shuffle_join_texts
from cartable.llm.hashing import generate_odd_multipliers, shingle_set, hash_words
from cartable.llm.passages import PassageRule, layout, find_repeated_passages
from cartable.llm.spans import remove_spans
from cartable.llm.tasks import map_rows
from cartable.operators.joins import lookup_join
from cartable.sources.scratch import materialise

SHINGLE_BATCH_SIZE = 4096

# A single pass over the texts emits one row per paragraph, plus one row of seeds per document.
SKETCH_SCHEMA = f"""{KEY_SCHEMA}, start int, end int, size int, digest binary, buckets array<long>,
    seeds array<long>, places array<int>"""


def remove_repeated_paragraphs(
    docs: DataFrame,
    *,
    paragraph_words: int = 20,
    min_words: int = 50,
    shingle_words: int = 5,
    similarity: float = 0.8,
    hashes: int = 64,
    recall: float = 0.999,
    excerpt_words: int = 32,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Remove duplicate paragraphs and passages, keeping the first occurrence.

    Returns `doc_id`, `n_bytes`, `n_removed`, the `removed` byte ranges and the remaining `text` for each row.

    Each line is a paragraph. It gets a MinHash signature if it has at least `paragraph_words` words or is the entire
    document; other short lines, such as headings, recur without being duplicates. The LSH bands are tuned so that a
    pair at `similarity` collides with probability `recall`. Candidate pairs match if the exact Jaccard similarity of
    their shingles is at least `similarity`. Only the first paragraph of each connected component, ordered by id and
    position, is kept.

    Paragraph matching misses passages that are embedded in other text or made of short lines. To find those, sliding
    windows also get a single-value MinHash, over n-grams short enough to survive an edit. Each collision is extended
    in both directions against the first occurrence of its n-gram, skipping any edit of up to twice `shingle_words`
    words that is followed by a shared shingle. A passage of at least `min_words` words whose aligned shingles reach
    `similarity` is removed from its first shared shingle to its last, as is an exact duplicate of at least
    `excerpt_words` words. Shorter duplicates within a line are kept, as are whole lines missing from the original.

    Null text is treated as empty, and null ids sort first. Duplicate rows are treated as one document: they are not
    deduplicated against each other, and each gets the same result.
    """
    if not shingle_words <= excerpt_words <= min_words < 2 * excerpt_words:
        raise ValueError(
            "excerpt_words must be at least a shingle, at most min_words, and over half of min_words"
        )
    bands = LSHBands.tuned(hashes, similarity, recall)
    multipliers = generate_odd_multipliers(shingle_words)
    permutations = generate_odd_multipliers(bands.count * bands.rows, seed=3)
    rule = PassageRule(min_words, shingle_words, similarity, excerpt_words)

    def compute_sketches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            words = hash_words(text)
            if len(words) >= excerpt_words:
                yield key, *[None] * 5, *rule.seeds(words)
            offsets, line_starts = layout(text)
            min_length = max(min(paragraph_words, len(words)), 1)
            paragraphs = [
                (start, end)
                for start, end in zip(line_starts, line_starts[1:])
                if end - start >= min_length
            ]
            if sets := [
                shingle_set(words[start:end], multipliers) for start, end in paragraphs
            ]:
                signatures = np.array(
                    [minhash(shingles, permutations) for shingles in sets]
                )
                for (start, end), shingles, buckets in zip(
                    paragraphs, sets, bands.buckets(signatures)
                ):
                    yield key, offsets[start], offsets[end], len(
                        shingles
                    ), xxh3_128_digest(shingles), buckets, None, None

    def compute_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, paragraph_spans in rows:
            for node, start, end in paragraph_spans:
                yield node, shingle_set(
                    hash_words(text[start:end]), multipliers
                ).tobytes()

    def load_shingle_sets(candidates: DataFrame) -> DataFrame:
        spans_by_doc = candidates.groupBy("key").agg(
            collect_list(array("node", "start", "end")).alias("places")
        )
        return map_rows(
            shuffle_join_texts(docs, spans_by_doc).select("text", "places"),
            compute_shingles,
            "node long, shingles binary",
        )

    sketch_rows = map_rows(select_keyed_texts(docs), compute_sketches, SKETCH_SCHEMA)
    sketches = materialise(
        sketch_rows.withColumn("node", monotonically_increasing_id())
    )
    members = find_similar_groups(
        sketches.filter("size > 0"), load_shingle_sets, similarity, block_shingles
    )
    spans = _find_later_occurrences(members, "root").union(
        find_repeated_passages(docs, sketches.filter("size IS NULL"), rule)
    )
    return (
        remove_spans(docs, spans)
        .withColumn("text", col("kept").cast("string"))
        .drop("kept", "key")
    )


def minhash(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a non-empty set. Each permutation is a multiplication by an odd number."""
    batches = (
        shingles[start : start + SHINGLE_BATCH_SIZE]
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE)
    )
    return np.minimum.reduce(
        [np.multiply.outer(batch, permutations).min(axis=0) for batch in batches]
    )


def _find_later_occurrences(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Return the spans that start at or after the end of the first span in their group."""
    spans = materialise(spans.select(*group_cols, "key", "start", "end"))
    first_ends = spans.groupBy(*group_cols).agg(
        F.min(struct("key", col("end").alias("start"))).alias("first_end")
    )
    later_spans = lookup_join(spans, first_ends, group_cols).filter(
        struct("key", "start") >= col("first_end")
    )
    return later_spans.select("key", "start", "end")
