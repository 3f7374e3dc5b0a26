"""Detect documents that contain a benchmark passage, either exactly or within a small edit distance."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from cartable.llm.corpus import (
    KEY_SCHEMA,
    prepare_join_side,
    select_keyed_texts,
    row_key,
    text_bytes,
    exclude_keys,
)
from cartable.llm.qgrams import QGramIndex, code_points
from cartable.llm.tasks import chunk_by_weight, map_rows
from cartable.sources.scratch import materialise

CHARACTERS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class LeakRule:
    """Matching criteria for benchmark leaks. Texts are lowercased and whitespace is collapsed before comparison.

    Every substring of an item with at least `passage_length` characters is a passage, at any offset; a shorter item is
    a single passage. A document leaks the item if one of its substrings is within `edit_rate` edits per character of a
    passage. Items under `min_length` characters are ignored because they would match by chance. The benchmark is
    searched in blocks of about `block_characters`, with one corpus scan per block. Neither the block size nor `q`
    affects the result.
    """

    edit_rate: float = 0.1
    passage_length: int = 80
    min_length: int = 30
    q: int = 8
    block_characters: int = 500_000

    def __post_init__(self) -> None:
        if (
            not 0 <= self.edit_rate < 1
            or min(self.passage_length, self.min_length, self.q) < 1
        ):
            raise ValueError(
                "the edit rate must be from 0 to below 1, and lengths must be positive"
            )

    def lengths(self) -> list[int]:
        """Return the passage lengths to search: the shortest for each edit budget, below twice `passage_length`.

        These cover all other lengths: a passage of at least twice `passage_length` that is within the edit rate has a
        half that is within it too.
        """
        longer_lengths = range(self.passage_length + 1, 2 * self.passage_length)
        return [
            self.passage_length,
            *(
                size
                for size in longer_lengths
                if self.budget(size) > self.budget(size - 1)
            ),
        ]

    def budget(self, length: int) -> int:
        return math.floor(self.edit_rate * length + 1e-9)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, sorted leaked `item_ids`, `n_items` and minimum `edits` (or null).

    `benchmark` has columns `item_id` and `text`. Null text is treated as empty on both sides. Duplicate rows get the
    same result, and duplicate items count once. An item with a null id flags the document but is not listed.
    """
    matches_by_key = _find_matches(docs, benchmark, rule).groupBy("key")
    leaks = prepare_join_side(
        matches_by_key.agg(
            collect_set("item_id").alias("item_ids"), F.min("edits").alias("edits")
        )
    )
    item_ids = coalesce(sort_array("item_ids"), array().cast("array<long>"))
    return (
        docs.select(row_key().alias("key"))
        .join(leaks, "key", "left")
        .select(
            "key.doc_id",
            col("edits").isNotNull().alias("contaminated"),
            item_ids.alias("item_ids"),
            F.size(item_ids).alias("n_items"),
            "edits",
        )
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents that `find_leaks` flags as contaminated, preserving all columns."""
    return exclude_keys(docs, _find_matches(docs, benchmark, rule))


def _find_matches(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    def normalise_and_split(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in rows:
            if len(item := _normalise(text)) >= rule.min_length:
                segments = _split_with_overlap(item, 2 * rule.passage_length)
                yield from (
                    (item_id, segment)
                    for segment in segments
                    if len(segment) >= min(len(item), rule.passage_length)
                )

    texts = benchmark.select(col("item_id").cast("long"), text_bytes())
    items = materialise(
        map_rows(texts, normalise_and_split, "item_id long, item string").distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(F.length("item"))).first()[0] or 1) / rule.block_characters
    )

    def search_block(block: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "item"), lit(num_blocks)) == block
        ).collect()
        search_func = partial(
            _search_partition, [tuple(row) for row in block_items], rule
        )
        return materialise(
            map_rows(
                select_keyed_texts(docs),
                search_func,
                f"{KEY_SCHEMA}, item_id long, edits int",
            )
        )

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def _normalise(text: bytes) -> str:
    return " ".join(text.decode(errors="replace").lower().split())


def _split_with_overlap(text: str, overlap: int) -> Iterator[str]:
    """Split text into bounded segments so that every substring of `overlap` characters lies within one of them."""
    return (
        text[start : start + CHARACTERS_AT_ONCE + overlap]
        for start in range(0, len(text), CHARACTERS_AT_ONCE)
    )


def _search_partition(
    items: list[tuple], rule: LeakRule, rows: Iterator[tuple]
) -> Iterator[tuple]:
    passage_lengths = rule.lengths()
    items_by_q = defaultdict(list)
    for item_id, item in items:
        lengths = [min(length, len(item)) for length in passage_lengths]
        budgets = [rule.budget(length) for length in lengths]
        q = min(
            rule.q,
            *(length // (budget + 1) for length, budget in zip(lengths, budgets)),
        )
        items_by_q[q].append((item_id, item, budgets, lengths))
    indexes = []
    for q, group in items_by_q.items():
        item_ids, patterns, budgets, lengths = zip(*group)
        indexes.append((item_ids, QGramIndex(patterns, budgets, q, lengths)))
    # Texts are concatenated and searched in batches. Passages contain no newlines, and no match can span this many.
    separator = "\n" * (6 * rule.budget(passage_lengths[-1]) + 2)
    overlap = passage_lengths[-1] + rule.budget(passage_lengths[-1])

    segments = (
        (key, segment)
        for key, text in rows
        for segment in _split_with_overlap(_normalise(text), overlap)
    )
    for chunk in chunk_by_weight(
        segments, lambda row: len(row[1]) + len(separator), CHARACTERS_AT_ONCE
    ):
        keys, texts = zip(*chunk)
        offsets = list(
            accumulate(
                (len(text) + len(separator) for text in texts), initial=len(separator)
            )
        )
        concatenated = code_points(separator.join(["", *texts, ""]))
        min_edits: dict[tuple, int] = {}
        for item_ids, index in indexes:
            for pattern_idx, end, edits in index.search(concatenated):
                match_key = bisect_left(offsets, end) - 1, item_ids[pattern_idx]
                min_edits[match_key] = min(edits, min_edits.get(match_key, edits))
        yield from (
            (keys[row_idx], item_id, edits)
            for (row_idx, item_id), edits in min_edits.items()
        )
