"""Exact substring deduplication using the suffix order of a prefix-free parse."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    inline_outer,
    least,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    transform,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cartable.llm.corpus import (
    KEY_SCHEMA,
    bind_once,
    prepare_join_side,
    select_keyed_texts,
    filter_duplicated_values,
    shuffle_join_texts,
)
from cartable.llm.prefix_free import PrefixFreeParser
from cartable.llm.spans import remove_spans, merge_spans
from cartable.llm.tasks import chunk_by_weight, map_rows
from cartable.sources.scratch import materialise

CONTEXT_BATCH_SIZE = 8192
PARSE_SCHEMA = f"""{KEY_SCHEMA}, phrase array<long>, context array<long>, start array<int>, lead array<int>,
    own_starts array<int>, own_ends array<int>, n_bytes int"""


def remove_repeated_strings(
    docs: DataFrame, *, length: int = 400, block_contexts: int = 16_384
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once in the corpus.

    Returns `doc_id`, `n_bytes`, `n_removed`, the `removed` spans, `kept` and `key` for each input row. `kept` holds
    the remaining UTF-8 bytes, which may be cut mid-character. All occurrences are removed, including the first. They
    may overlap but never cross document boundaries.

    Each text is parsed into phrases, and each substring is assigned to the context of its first complete phrase.
    Suffixes are sorted only where adjacent ones could match, so the cost scales with the number of distinct repeats
    rather than the number of occurrences:

    - A phrase that occurs only once cannot be part of a repeated substring.
    - A context that occurs more than once is repeated in full. Contexts are identified by 128 bits of hashes.
    - The distinct contexts of a phrase are sorted in blocks of at most `block_contexts`.

    Null text is treated as empty. IDs are ignored when matching, so duplicate rows count as repeats.
    """
    parsing = PrefixFreeParser(length)
    rows = map_rows(
        select_keyed_texts(docs), partial(_parse_contexts, parsing), PARSE_SCHEMA
    )
    parsed = materialise(rows.withColumn("row", monotonically_increasing_id()))
    keys = prepare_join_side(parsed.select("row", "key", "n_bytes"))

    occurrences = parsed.select(
        "row", inline(arrays_zip("phrase", "context", "start", "lead"))
    )
    candidates = materialise(filter_duplicated_values(occurrences, "phrase"))
    example = F.min(struct("row", "start", "lead")).alias("example")
    contexts = materialise(
        candidates.groupBy("phrase", "context").agg(count("*").alias("copies"), example)
    )

    intra_doc_spans = parsed.select("row", inline(arrays_zip("own_starts", "own_ends")))
    duplicate_contexts = candidates.join(
        contexts.filter("copies > 1"), ["phrase", "context"], "left_semi"
    )
    full_spans = duplicate_contexts.select(
        "row", "start", (col("start") + col("lead") + length).alias("end")
    )
    partial_spans = _find_partial_repeats(
        _build_variant_blocks(docs, contexts, keys, length, block_contexts), parsing
    )
    spans = full_spans.union(intra_doc_spans).union(partial_spans).join(keys, "row")
    return remove_spans(
        docs, spans.select("key", "start", least("end", "n_bytes").alias("end"))
    )


def _parse_contexts(
    parsing: PrefixFreeParser, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each text's distinct contexts and the spans of those repeated within it, e.g. in a run of one word."""
    for key, text in rows:
        if len(text) < parsing.length:
            continue
        phrase_starts, phrase_ends, starts, ends = parsing.parse(text)
        contexts, first_indices, inverse, counts = np.unique(
            _hash_ranges(text, starts, ends), True, True, True
        )
        order = np.argsort(first_indices)
        first_indices = first_indices[order]
        is_repeated = counts[inverse] > 1
        phrases = _hash_ranges(
            text, phrase_starts[first_indices], phrase_ends[first_indices]
        )
        leads = (phrase_starts - starts)[first_indices]
        yield key, phrases, contexts[order], starts[first_indices], leads, *merge_spans(
            starts[is_repeated], ends[is_repeated]
        ), len(text)


def _hash_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = (
        xxh3_64_intdigest(text[start:end]) for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _build_variant_blocks(
    docs: DataFrame,
    contexts: DataFrame,
    keys: DataFrame,
    length: int,
    block_contexts: int,
) -> DataFrame:
    """Group each phrase's distinct contexts into blocks.

    Returns one row per block with an example of each context. `split` is true if the phrase has multiple blocks.
    """
    variant_counts = contexts.groupBy("phrase").count().filter("count > 1")
    n_blocks = ceil(col("count") / block_contexts)
    block = struct(
        "phrase",
        (n_blocks > 1).alias("split"),
        pmod("context", n_blocks).alias("number"),
    )
    variants = contexts.join(materialise(variant_counts), "phrase").select(
        block.alias("block"), "example.*"
    )
    locations = (
        variants.join(keys, "row")
        .groupBy("key")
        .agg(collect_list(struct(*variants.columns)).alias("places"))
    )

    def extract_context_texts(text: Column) -> Column:
        return transform(
            "places",
            lambda loc: loc.withField(
                "text", substring(text, loc.start + 1, loc.lead + length)
            ),
        )

    examples = shuffle_join_texts(docs, locations).select(
        inline_outer(bind_once(col("text"), extract_context_texts))
    )
    grouped = examples.groupBy("block").agg(
        collect_set(struct("row", "start", "lead", "text")).alias("examples")
    )
    return grouped.select(
        "block.split",
        *(f"examples.{name}" for name in ("row", "start", "lead", "text")),
    )


def _find_partial_repeats(blocks: DataFrame, parsing: PrefixFreeParser) -> DataFrame:
    """Find the spans of substrings shared by distinct contexts, within or across blocks."""
    spans = materialise(
        map_rows(
            blocks,
            partial(_sort_blocks, parsing),
            "row long, start int, end int, digest binary",
        )
    )
    cross_block_spans = filter_duplicated_values(
        spans.filter(col("digest").isNotNull()), "digest"
    )
    return (
        spans.filter(col("digest").isNull())
        .unionByName(cross_block_spans)
        .select("row", "start", "end")
    )


def _sort_blocks(parsing: PrefixFreeParser, blocks: Iterator[tuple]) -> Iterator[tuple]:
    """Sort the suffixes in each block and yield the repeated span of each context.

    Blocks of a split phrase also yield a digest of each distinct substring for matching across blocks.
    """
    length = parsing.length
    for chunk in chunk_by_weight(
        blocks, lambda block: len(block[1]), CONTEXT_BATCH_SIZE
    ):
        *metadata, texts = zip(
            *(
                (is_split, *example)
                for is_split, *columns in chunk
                for example in zip(*columns)
            )
        )
        is_split, row_ids, starts, leads = map(np.array, metadata)
        # All substrings of a context overlap at its phrase, so the first and last repeats bound one contiguous span.
        first_offsets = leads + 1
        last_offsets = np.full(len(texts), -1)
        for distance, order, equals_previous in parsing.corpus_order(texts, leads):
            repeated = order[equals_previous | np.roll(equals_previous, -1)]
            first_offsets[repeated] = leads[repeated] - distance
            last_offsets[repeated] = np.maximum(
                last_offsets[repeated], first_offsets[repeated]
            )
            for i in order[is_split[order] & ~equals_previous].tolist():
                offset = int(leads[i]) - distance
                start = int(starts[i]) + offset
                yield int(row_ids[i]), start, start + length, xxh3_128_digest(
                    texts[i][offset : offset + length]
                )
        for row_id, start, end in np.column_stack(
            [row_ids, starts + first_offsets, starts + last_offsets + length]
        )[last_offsets >= 0].tolist():
            yield row_id, start, end, None
