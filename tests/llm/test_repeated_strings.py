"""Test repeated substring removal against brute-force substring counts."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartable.llm import jobs, prefix_free
from cartable.llm.prefix_free import PrefixFreeParser
from cartable.llm.repeated_strings import remove_repeated_strings
from tests.llm.made_up import (
    make_dataframe,
    make_edge_case_rows,
    make_text,
    replace_words,
    write_corpus,
)
from tests.support import assert_same_rows

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"\x00", b"abc" * 5, b"\x00" * 9, b"the same old words"]),
    min_size=40,
)


def brute_force_repeated_strings(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        retained_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield row[0], len(text), int(removed_mask.sum()), sum(
            value for value, _ in groupby(removed_mask.tolist())
        ), retained_bytes


@given(REPETITIVE_CHUNKS.map(b"".join), st.integers(16, 40))
@settings(deadline=None, database=None, derandomize=True, max_examples=50)
def test_combined_suffix_orders_sort_and_cover_all_substrings(text, length):
    parser = PrefixFreeParser(length)
    phrase_starts, phrase_ends, starts, ends = parser.parse(text)
    assert (phrase_ends <= starts + length).all()
    contexts = [text[start:end] for start, end in zip(starts, ends)]
    seen_offsets = []
    for distance, order, equals_previous in parser.corpus_order(
        contexts, phrase_starts - starts
    ):
        offsets = (phrase_starts[order] - distance).tolist()
        substrings = [text[i : i + length] for i in offsets]
        assert substrings == sorted(substrings)
        assert equals_previous.tolist() == [
            current == previous
            for current, previous in zip(substrings, [None, *substrings])
        ]
        seen_offsets += offsets
    assert sorted(seen_offsets) == list(range(len(text) - length + 1))


def test_triggers_are_independent_of_chunk_size(monkeypatch):
    text = make_text("pieces", 2_000).encode()
    expected = PrefixFreeParser(400).triggers(text).tolist()
    monkeypatch.setattr(prefix_free, "BYTES_AT_ONCE", 97)
    assert PrefixFreeParser(400).triggers(text).tolist() == expected


@pytest.mark.parametrize("length, block_contexts", [(400, 16_384), (400, 3), (40, 5)])
def test_removed_bytes_match_brute_force(spark, length, block_contexts):
    rng = random.Random(length)
    passage = make_text("shared", 200, "south")
    base_text = make_text("plain", 400)
    texts = [
        make_text(n, n)
        + passage[rng.randrange(200) : -rng.randrange(1, 200)]
        + make_text(-n, n % 5)
        for n in range(25)
    ]
    texts += [
        replace_words(make_text("near", 400), *rng.sample(range(400), 4))
        for _ in range(8)
    ]
    texts += [
        f"{marker}{base_text[:length]}{marker}{base_text[-length + 1 :]}{marker}"
        for marker in "12"
    ]
    texts += [
        "q" * length,
        "w" * (length + 1),
        "ab" * length + "c",
        base_text[900:1100],
        base_text[1100:1300],
        base_text[900:1300],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = remove_repeated_strings(
        make_dataframe(spark, rows), length=length, block_contexts=block_contexts
    )
    actual_df = result_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed)", "kept"
    )
    assert_same_rows(actual_df, brute_force_repeated_strings(rows, length))


def test_reports_passage_over_fifty_words_even_if_too_short_to_remove(spark, tmp_path):
    passages = {count: make_text(count, count) for count in (50, 51, 120)}
    assert len(passages[51]) < 390 and len(passages[120]) > 400
    # Three texts share each doc_id, and their counts must stay separate.
    ids_by_marker = {"1": 1, "2": None}
    rows = [
        (doc_id, f"{marker} {passage} {marker}")
        for marker, doc_id in ids_by_marker.items()
        for passage in passages.values()
    ]
    result_df = jobs.repeated_strings(spark, write_corpus(tmp_path, documents=rows))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_shared_words",
    ]
    expected_counts = [(0, 0), (0, 51), (len(passages[120]) + 2, 120)] * 2
    expected = [
        (doc_id, len(text), *counts)
        for (doc_id, text), counts in zip(rows, expected_counts)
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_bytes", "n_removed", "n_shared_words"), expected
    )
