"""Merge byte spans and remove them from documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    shiftleft,
    substring,
    zip_with,
)

from cartable.llm.corpus import KEY_SCHEMA, bind_once, shuffle_join_texts
from cartable.llm.tasks import map_rows


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans (`key`, `start`, `end`) from the documents' UTF-8 bytes. Spans may overlap or repeat.

    Returns one row per row of `docs` with `doc_id`, `n_bytes`, `n_removed`, `removed` (the merged spans, 0-based and
    end-exclusive), `kept` (the remaining bytes) and `key`.
    """
    merged_spans = merge_spans_by_key(spans)
    empty_array = array().cast("array<int>")
    starts = coalesce("start", empty_array)
    ends = coalesce("end", empty_array)

    def concat_remaining_bytes(text: Column) -> Column:
        segments = zip_with(
            array_prepend(ends, 0),
            array_append(starts, length(text)),
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )
        return concat_ws("", segments).cast("binary")

    return shuffle_join_texts(docs, merged_spans, "left").select(
        "key.doc_id",
        length("text").cast("long").alias("n_bytes"),
        total_span_length(starts, ends).alias("n_removed"),
        arrays_zip(starts.alias("start"), ends.alias("end")).alias("removed"),
        bind_once(col("text"), concat_remaining_bytes).alias("kept"),
        "key",
    )


def merge_spans_by_key(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning `start` and `end` arrays for each `key`."""
    packed = shiftleft(col("start").cast("long"), 32) + col("end")
    grouped = spans.groupBy("key").agg(collect_set(packed))
    return map_rows(
        grouped, _merge_packed_spans, f"{KEY_SCHEMA}, start array<int>, end array<int>"
    )


def total_span_length(starts: Column, ends: Column) -> Column:
    """Sum the lengths of non-overlapping spans, given arrays of their start and end offsets."""
    return aggregate(
        zip_with(ends, starts, lambda end, start: end - start),
        lit(0).cast("long"),
        lambda acc, x: acc + x,
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The spans must be sorted by start offset."""
    if not len(starts):
        return starts, ends
    max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.r_[True, has_gap]], max_ends[np.r_[has_gap, True]]


def _merge_packed_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, packed in rows:
        sorted_spans = np.sort(packed)
        yield key, *merge_spans(
            (sorted_spans >> 32).astype(np.int32), sorted_spans.astype(np.int32)
        )
