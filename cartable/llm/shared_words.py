"""Compute exact word counts for passages shared across documents, regardless of their byte length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from cartable.llm.corpus import (
    KEY_SCHEMA,
    prepare_join_side,
    select_keyed_texts,
    shuffle_join_texts,
)
from cartable.llm.hashing import (
    is_run_start,
    hash_strings,
    generate_odd_multipliers,
    hash_ngrams,
    sliding_extreme,
    hash_words,
)
from cartable.llm.spans import total_span_length, merge_spans_by_key
from cartable.llm.tasks import map_rows
from cartable.sources.scratch import materialise

ANCHOR_WORDS = 12
# Sentinel row ID for a context that occurs in multiple rows. It must not collide with a real row ID.
MULTIPLE_ROWS = -1
CONTEXTS_SCHEMA = f"{KEY_SCHEMA}, anchor array<long>, context array<long>, start array<int>, end array<int>"
WINDOWS_SCHEMA = "row long, window array<long>, start array<int>"


def count_shared_words(docs: DataFrame, *, min_words: int = 51) -> DataFrame:
    """Count the words in each text covered by a window of `min_words` words that also occurs in another row.

    Returns `key` and `n_shared_words`, omitting texts with no shared window. Matching ignores differences in ASCII
    whitespace and ASCII case. Every occurrence counts, including the first and those in duplicate rows. Windows that
    repeat only within a single text do not count.

    Each window is anchored at its minimizer (the short n-gram with the lowest hash), so equal windows have equal
    anchors. Consecutive windows with the same anchor form a context. A context found in multiple rows is shared in
    full, and windows are compared individually only when an anchor has several distinct contexts. Anchors, contexts
    and windows are all identified by 64-bit hashes.
    """
    if min_words < 1:
        raise ValueError("a passage must have at least one word")
    rows = map_rows(
        select_keyed_texts(docs), partial(_extract_contexts, min_words), CONTEXTS_SCHEMA
    )
    parsed = materialise(rows.withColumn("row", monotonically_increasing_id()))
    keys = prepare_join_side(parsed.select("row", "key"))

    occurrences = parsed.select(
        "row", inline(arrays_zip("anchor", "context", "start", "end"))
    )
    candidates = materialise(_filter_shared_across_rows(occurrences, "anchor"))
    example = F.min(struct("row", "start", "end")).alias("example")
    contexts = candidates.groupBy("anchor", "context").agg(
        example, F.max("row").alias("last_row")
    )
    shared_contexts = materialise(
        contexts.filter("example.row < last_row").select(
            "anchor", "context", "example.*"
        )
    )
    full_spans = candidates.join(
        shared_contexts, ["anchor", "context"], "left_semi"
    ).select("row", "start", "end")
    unshared_contexts = materialise(
        candidates.join(shared_contexts, ["anchor", "context"], "left_anti")
    )

    examples = shared_contexts.join(
        materialise(unshared_contexts.select("anchor").distinct()),
        "anchor",
        "left_semi",
    )
    variants = unshared_contexts.withColumn("owner", col("row")).unionByName(
        examples.withColumn("owner", lit(MULTIPLE_ROWS))
    )
    spans = full_spans.union(
        _find_shared_windows(docs, variants.join(keys, "row"), min_words)
    ).join(keys, "row")
    return merge_spans_by_key(spans).select(
        "key", total_span_length(col("start"), col("end")).alias("n_shared_words")
    )


def _filter_shared_across_rows(occurrences: DataFrame, column: str) -> DataFrame:
    """Keep occurrences whose `column` value appears in more than one `row`. Spark can split skewed join keys."""
    values = occurrences.groupBy(column).agg(
        (F.min("row") < F.max("row")).alias("several")
    )
    return occurrences.join(
        materialise(values.filter("several").select(column)), column, "left_semi"
    )


def _extract_contexts(min_words: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    multipliers = generate_odd_multipliers(min(ANCHOR_WORDS, min_words))
    for key, text in rows:
        word_hashes = hash_words(text)
        if len(word_hashes) < min_words:
            continue
        anchors = sliding_extreme(
            np.minimum,
            hash_ngrams(word_hashes, multipliers),
            min_words - len(multipliers) + 1,
        )
        starts = np.flatnonzero(is_run_start(anchors)).astype(np.int32)
        ends = np.append(starts[1:] + (min_words - 1), np.int32(len(word_hashes)))
        contexts = hash_strings(
            [
                word_hashes[start:end].tobytes()
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
        )
        yield key, anchors[starts].view(np.int64), contexts.view(np.int64), starts, ends


def _find_shared_windows(
    docs: DataFrame, variants: DataFrame, min_words: int
) -> DataFrame:
    """Find the spans of windows shared by contexts with different `owner` values."""
    grouped = variants.groupBy("key").agg(
        collect_list(struct("owner", "start", "end")).alias("places")
    )
    locations = grouped.select("key", "places.owner", "places.start", "places.end")
    texts = shuffle_join_texts(docs, locations).select("text", "owner", "start", "end")
    window_hashes = materialise(
        map_rows(texts, partial(_windows, min_words), WINDOWS_SCHEMA)
    )
    shared_windows = _filter_shared_across_rows(
        window_hashes.select("row", inline(arrays_zip("window", "start"))), "window"
    )
    return shared_windows.filter(col("row") != MULTIPLE_ROWS).select(
        "row", "start", (col("start") + min_words).alias("end")
    )


def _windows(min_words: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    multipliers = generate_odd_multipliers(min_words)
    for text, *locations in rows:
        word_hashes = hash_words(text)
        for owner, start, end in zip(*locations):
            window_hashes = hash_ngrams(word_hashes[start:end], multipliers).view(
                np.int64
            )
            yield owner, window_hashes, np.arange(
                start, start + len(window_hashes), dtype=np.int32
            )
