"""Find duplicate passages at any offset by seed-and-extend: match sampled word n-grams, then extend each match."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from cartable.llm.corpus import (
    KEY_SCHEMA,
    prepare_join_side,
    filter_duplicated_values,
    join_texts,
)
from cartable.llm.hashing import (
    generate_odd_multipliers,
    hash_ngrams,
    sliding_extreme,
    hash_words,
)
from cartable.llm.spans import merge_spans
from cartable.llm.tasks import map_rows
from cartable.operators.joins import lookup_join
from cartable.sources.scratch import materialise

IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])
BLOCK_BYTES = 4 << 20
HASH_BYTES = 8


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for duplicate passages.

    A duplicate is `excerpt_words` identical words, or `min_words` words whose aligned shingles reach `similarity`.
    """

    min_words: int
    shingle_words: int
    similarity: float
    excerpt_words: int

    @cached_property
    def intact_words(self) -> int:
        """Exact match length guaranteed in any duplicate: the longer part of the shortest passage split by an edit."""
        shared_shingles = self.similarity * (self.min_words - self.shingle_words + 1)
        # Each edit adds at least this many shingles to the union, which bounds the edit frequency.
        shingles_per_edit = 2 * self.shingle_words - 1
        num_parts = max(
            2,
            1
            + math.floor(
                shared_shingles * (1 / self.similarity - 1) / shingles_per_edit
            ),
        )
        return min(
            math.ceil(shared_shingles / num_parts) + self.shingle_words - 1,
            self.excerpt_words,
        )

    @cached_property
    def factors(self) -> np.ndarray:
        return generate_odd_multipliers(self.excerpt_words, seed=4)

    def seeds(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return short n-gram minimizers. Every duplicate shares at least one with its original."""
        return _find_minimizers(
            words, self.factors[: (self.intact_words + 1) // 2], self.intact_words
        )

    def excerpts(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return long n-gram minimizers, which locate the original even if all its seeds first occur in other texts."""
        return _find_minimizers(words, self.factors, self.min_words)


class _Segment:
    """A slice of text beginning at byte offset `start`, with its word hashes in forward and reverse order."""

    def __init__(self, start: int, text: bytes):
        words = hash_words(text)
        self.start = start
        self.text = text
        self.size = len(words)
        self.forward = words.tobytes()
        self.backward = words[::-1].tobytes()

    @cached_property
    def layout(self) -> tuple[np.ndarray, np.ndarray]:
        offsets, line_starts = layout(self.text)
        return offsets + self.start, np.unique(line_starts)


def find_repeated_passages(
    docs: DataFrame, seeds_df: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the byte ranges (`key`, `start`, `end`) that duplicate earlier text.

    `seeds_df` must be materialised, with each document's `key`, a unique `node`, and the `seeds` and `places` from
    `rule.seeds`. Later segments are buffered in blocks of bounded size, and each original is streamed once through
    every block that needs it.
    """
    segments = _extract_segments(docs, seeds_df, rule)
    segment_key = struct("key.doc_id", "key.text_hash", "start").alias("stretch")
    seeds = segments.select(segment_key, inline(arrays_zip("seeds", "places"))).toDF(
        "stretch", "seed", "place"
    )
    position = struct("stretch", "place")
    first_hits = (
        seeds.groupBy("seed")
        .agg(F.min(position).alias("first"), count("*").alias("count"))
        .filter("count > 1")
    )
    later_hits = lookup_join(seeds, first_hits, ["seed"]).filter(
        position > col("first")
    )
    collisions = collect_set(
        shiftleft(col("place").cast("long"), 32) + col("first.place")
    ).alias("collisions")
    pairs = materialise(
        later_hits.groupBy(col("stretch").alias("copy"), "first.stretch").agg(
            collisions
        )
    )

    num_blocks = math.ceil((segments.agg(F.sum("size")).first()[0] or 1) / BLOCK_BYTES)
    # Each block has two phases (`turn`): an even one buffers its copies, then an odd one streams their originals.
    phase = 2 * pmod(xxhash64("copy"), lit(num_blocks))
    pairs = pairs.withColumn("turn", phase + 1)
    assignments = pairs.select("stretch", "turn").union(pairs.select("copy", phase))
    segment_phases = prepare_join_side(
        assignments.groupBy("stretch").agg(collect_set("turn").alias("turns"))
    )
    texts = segments.select(segment_key, "text").join(segment_phases, "stretch")
    rows = texts.select(explode("turns").alias("turn"), "stretch", "text").unionByName(
        pairs, True
    )
    sorted_df = rows.repartition(shiftright("turn", 1)).sortWithinPartitions(
        "turn", "stretch", isnull("text")
    )
    comparison_df = sorted_df.select("turn", "stretch", "text", "copy", "collisions")
    return materialise(
        map_rows(
            comparison_df, partial(_compare, rule), f"{KEY_SCHEMA}, start int, end int"
        )
    )


def layout(text: bytes) -> tuple[np.ndarray, list[int]]:
    """Return the byte offset of each word and the first word index of each line, both with an end sentinel."""
    data = np.frombuffer(b" " + text, np.uint8)
    in_word = IS_WORD_BYTE[data]
    offsets = np.flatnonzero(in_word[1:] > in_word[:-1])
    line_breaks = np.searchsorted(offsets, np.flatnonzero(data == ord("\n")))
    return np.append(offsets, len(text)).astype(np.int32), [
        0,
        *line_breaks.tolist(),
        len(offsets),
    ]


def _find_minimizers(
    words: np.ndarray, multipliers: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word index of each n-gram with the minimum hash in some window of `window_size` words."""
    if len(words) < window_size:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    hashes = hash_ngrams(words, multipliers)
    width = window_size - len(multipliers) + 1
    padding = np.zeros(width - 1, np.uint64)
    window_minima = np.concatenate(
        [padding, sliding_extreme(np.minimum, hashes, width), padding]
    )
    starts = np.flatnonzero(hashes == sliding_extreme(np.maximum, window_minima, width))
    # When a single word repeats, all n-gram hashes tie; one per `width` positions covers the same text.
    keep_mask = (hashes[starts[1:-1]] != hashes[starts[:-2]]) | (
        starts[1:-1] // width != starts[:-2] // width
    )
    starts = np.delete(starts, 1 + np.flatnonzero(~keep_mask))
    return hashes[starts].view(np.int64), starts.astype(np.int32)


def _extract_segments(
    docs: DataFrame, seeds_df: DataFrame, rule: PassageRule
) -> DataFrame:
    """Extract the text segments around shared seeds, with their seeds and excerpts. No other text is shuffled.

    A segment covers a sequence of nearby shared seeds, plus a margin of two passage lengths on each side.
    """
    margin = 2 * rule.min_words

    def compute_ranges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, positions in rows:
            sorted_positions = np.sort(np.array(positions, np.int32))
            yield node, *merge_spans(
                np.maximum(sorted_positions - margin, 0), sorted_positions + margin
            )

    def slice_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, starts, stops in rows:
            offsets, _ = layout(text)
            for start, end in zip(
                offsets[starts].tolist(), offsets.take(stops, mode="clip").tolist()
            ):
                words = hash_words(text[start:end])
                minimizers = map(
                    np.concatenate, zip(rule.seeds(words), rule.excerpts(words))
                )
                yield key, start, end - start, text[start:end], *minimizers

    seeds = seeds_df.select("node", inline(arrays_zip("seeds", "places"))).toDF(
        "node", "seed", "place"
    )
    shared_positions = (
        filter_duplicated_values(seeds, "seed")
        .groupBy("node")
        .agg(collect_list("place"))
    )
    node_ranges = map_rows(
        shared_positions,
        compute_ranges,
        "node long, firsts array<int>, stops array<int>",
    )
    doc_ranges = (
        node_ranges.join(seeds_df.select("node", "key"), "node").drop("node").distinct()
    )
    schema = f"{KEY_SCHEMA}, start int, size int, text binary, seeds array<long>, places array<int>"
    return materialise(
        map_rows(
            join_texts(docs, doc_ranges).select("key", "text", "firsts", "stops"),
            slice_segments,
            schema,
        )
    )


def _compare(rule: PassageRule, rows: Iterator[tuple]) -> Iterator[tuple]:
    block, copies, original = None, {}, None
    for phase, segment_key, text, copy_key, collisions in rows:
        if phase // 2 != block:
            block, copies = phase // 2, {}
        if phase % 2 == 0:
            copies[tuple(segment_key.values())] = _Segment(segment_key["start"], text)
        elif text is not None:
            original = _Segment(segment_key["start"], text)
        else:
            copy = copies[tuple(copy_key.values())]
            for start, stop in _repeats(
                copy, copy if copy_key == segment_key else original, collisions, rule
            ):
                offsets, _ = copy.layout
                yield (copy_key["doc_id"], copy_key["text_hash"]), offsets[
                    start
                ], offsets[stop]


def _repeats(
    copy: _Segment, original: _Segment, collisions: list[int], rule: PassageRule
) -> Iterator[tuple[int, int]]:
    """Yield duplicate word ranges by extending each collision not already covered by an earlier extension."""
    end_by_diagonal: dict[int, int] = {}
    end_by_source: dict[int, int] = {}
    for pos, source in (divmod(packed, 1 << 32) for packed in sorted(collisions)):
        # Periodic text collides with the same source position every period; skip hits deep inside a known duplicate.
        if pos < end_by_diagonal.get(
            pos - source, 0
        ) or pos + 2 * rule.min_words < end_by_source.get(source, 0):
            continue
        matches = _extend_seed_match(copy, original, pos, source, rule.shingle_words)
        end_by_diagonal.update(
            (start - src_start, start + size) for start, src_start, size in matches
        )
        for start, src_start, stop in _verify_matches(matches, copy, rule):
            # If a passage overlaps its own original, keep the beginning of the original.
            start = (
                max(start, src_start + rule.excerpt_words)
                if copy is original
                else start
            )
            if stop - start >= rule.excerpt_words:
                if start <= pos + rule.excerpt_words:
                    end_by_source[source] = max(stop, end_by_source.get(source, 0))
                yield start, stop


def _extend_seed_match(
    copy: _Segment, original: _Segment, pos: int, source: int, shingle_words: int
) -> list[tuple[int, int, int]]:
    """Return the exact matches on both sides of a seed, in order, as (copy start, original start, length) in words."""
    reversed_positions = copy.size - pos, original.size - source
    (_, _, left_size), *left = _align_forward(
        copy.backward, original.backward, *reversed_positions, shingle_words
    )
    (_, _, right_size), *right = _align_forward(
        copy.forward, original.forward, pos, source, shingle_words
    )
    left = [
        (copy.size - start - size, original.size - src_start - size, size)
        for start, src_start, size in reversed(left)
    ]
    return [
        *left,
        (pos - left_size, source - left_size, left_size + right_size),
        *right,
    ]


def _align_forward(
    copy: bytes, original: bytes, pos: int, source: int, shingle_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield exact matches from the given word positions onwards.

    An edit up to two shingles long is skipped if a shared shingle follows it.
    """
    pos, source, shingle_bytes = (
        pos * HASH_BYTES,
        source * HASH_BYTES,
        shingle_words * HASH_BYTES,
    )
    while True:
        copy_start, src_start = pos, source
        for step in (16 * HASH_BYTES, HASH_BYTES):
            while (
                pos + step <= len(copy)
                and copy[pos : pos + step] == original[source : source + step]
            ):
                pos, source = pos + step, source + step
        yield copy_start // HASH_BYTES, src_start // HASH_BYTES, (
            pos - copy_start
        ) // HASH_BYTES
        starts = range(
            pos, min(pos + 2 * shingle_bytes, len(copy) - shingle_bytes) + 1, HASH_BYTES
        )
        candidates = (
            (
                i,
                original.find(
                    copy[i : i + shingle_bytes], source, source + 3 * shingle_bytes
                ),
            )
            for i in starts
        )
        if not (anchors := [pair for pair in candidates if pair[1] >= 0]):
            return
        pos, source = min(anchors, key=sum)


def _verify_matches(
    matches: list[tuple[int, int, int]], copy: _Segment, rule: PassageRule
) -> Iterator[tuple[int, int, int]]:
    """Yield (copy start, original start, copy stop) in words for each match or chain of matches that meets `rule`."""
    yield from (
        (start, src_start, start + size)
        for start, src_start, size in matches
        if size >= rule.excerpt_words
    )
    if len(matches) == 1:
        return
    starts, src_starts, sizes = np.array(matches).T
    _, line_starts = copy.layout
    # A whole line between two matches is a separate paragraph rather than an edit, so it ends the passage.
    gap_has_line = (
        np.searchsorted(line_starts, starts[1:], "right")
        - np.searchsorted(line_starts, (starts + sizes)[:-1])
        > 1
    )
    numerator, denominator = (
        Fraction(rule.similarity).limit_denominator(10_000).as_integer_ratio()
    )
    match_scores = (numerator + denominator) * (sizes - rule.shingle_words + 1)
    # Matches i through j reach the Jaccard threshold if and only if end_scores[j] >= start_scores[i].
    start_scores = (
        np.cumsum(match_scores) - match_scores - numerator * (starts + src_starts)
    )
    end_scores = np.cumsum(match_scores) - numerator * (
        starts + src_starts + 2 * (sizes - rule.shingle_words + 1)
    )
    for chain in np.split(np.arange(len(matches)), np.flatnonzero(gap_has_line) + 1):
        last_indices = chain[-1] - np.searchsorted(
            np.maximum.accumulate(end_scores[chain][::-1]), start_scores[chain]
        )
        for first, last in zip(chain.tolist(), last_indices.tolist()):
            span_length = (
                max(starts[last] - starts[first], src_starts[last] - src_starts[first])
                + sizes[last]
            )
            if last > first and span_length >= rule.min_words:
                yield starts[first], src_starts[first], starts[last] + sizes[last]
