"""Test shared word counts against a brute-force inverted index of word n-grams. All text is synthetic."""

import random
from collections import defaultdict

import pytest

from cartable.llm.shared_words import count_shared_words
from tests.llm.made_up import (
    make_dataframe,
    make_edge_case_rows,
    make_text,
    replace_words,
    make_words,
)
from tests.support import assert_same_rows


def brute_force_shared_counts(rows, ngram_size):
    words_by_row = [(row[1] or "").encode().lower().split() for row in rows]
    ngrams_by_row = [
        [tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)]
        for words in words_by_row
    ]
    inverted_index, counts = defaultdict(set), {}
    for row_index, ngrams in enumerate(ngrams_by_row):
        for ngram in ngrams:
            inverted_index[ngram].add(row_index)
    for row, ngrams in zip(rows, ngrams_by_row):
        shared_starts = [
            i for i, ngram in enumerate(ngrams) if len(inverted_index[ngram]) > 1
        ]
        counts[row[:2]] = len(
            {pos for i in shared_starts for pos in range(i, i + ngram_size)}
        )
    return [(doc_id, count) for (doc_id, _), count in counts.items() if count]


@pytest.mark.parametrize("min_words", [51, 20, 3])
def test_shared_word_counts_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    passage = make_words("shared", 600, "south")
    excerpts = [
        passage[i : i + min_words + rng.randrange(-2, 20)]
        for i in rng.sample(range(500), 30)
    ]
    texts = [
        " ".join([*make_words(n, n), *excerpt, *make_words(-n, n % 5)])
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        replace_words(make_text("near", 400), *rng.sample(range(400), 6))
        for _ in range(5)
    ]
    texts += [
        " ".join(rng.choices(["a " * 17, "b", "a b c " * 9], k=20)) for _ in range(10)
    ]
    texts += [
        texts[3].upper(),
        texts[4].replace(" ", " \n"),
        "again " * min_words,
        "alone " * 200,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = count_shared_words(make_dataframe(spark, rows), min_words=min_words)
    assert_same_rows(
        result_df.select("key.doc_id", "n_shared_words"),
        brute_force_shared_counts(rows, min_words),
    )


def test_counts_both_shared_passage_and_its_excerpt_in_same_document(spark):
    passage = make_words("whole", 300)
    rows = [
        (1, " ".join([*passage, "x", *passage[100:151], "y"])),
        (2, " ".join(passage)),
    ]
    result_df = count_shared_words(make_dataframe(spark, rows))
    assert_same_rows(
        result_df.select("key.doc_id", "n_shared_words"), [(1, 351), (2, 300)]
    )
