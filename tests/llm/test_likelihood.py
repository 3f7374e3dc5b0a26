"""Test the lattice against exhaustive segmentation, and document scores against reference token counts."""

import math
import os
import struct
import zlib
from collections import Counter

import numpy as np
import pytest

from cartable.llm.lattice import Lattice, read_vocabulary
from cartable.llm.likelihood import score_documents
from tests.llm.made_up import make_dataframe, make_edge_case_rows, make_text
from tests.support import assert_same_rows

VOCABULARY = {
    b" a": -1.0,
    b"a": -2.0,
    b"ab": -1.5,
    b"b": -2.5,
    b"bab": -3.0,
    b" abab": -4.0,
    "é".encode(): -3.5,
}
ALL_PIECES = {bytes([value]): -4.0 for value in range(256)} | VOCABULARY


def segmentations(word):
    if not word:
        return [[]]
    prefixes = (
        word[:size] for size in range(1, len(word) + 1) if word[:size] in ALL_PIECES
    )
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in segmentations(word[len(prefix) :])
    ]


def weight(pieces, total=1.0):
    return math.prod(math.exp(ALL_PIECES[piece]) / total for piece in pieces)


def test_forward_backward_sums_over_all_segmentations():
    words = [b" ababab", " aébab".encode(), b" \x00zz\xffab"]
    counts = [3, 1, 2]
    matrix = np.array([list(word) for word in words], np.uint8)
    weights = np.array(list(ALL_PIECES.values()))
    marginals = [sum(map(weight, segmentations(word))) for word in words]
    expected_counts = Counter()
    for word, count, marginal in zip(words, counts, marginals):
        for pieces in segmentations(word):
            for piece in pieces:
                expected_counts[piece] += count * weight(pieces) / marginal
    lattice = Lattice(list(ALL_PIECES))
    assert lattice.log_probabilities(matrix, weights) == pytest.approx(
        np.log(marginals)
    )
    assert lattice.expected_counts(matrix, np.array(counts), weights) == pytest.approx(
        [expected_counts[p] for p in ALL_PIECES]
    )


def test_read_vocabulary_preserves_unigram_scores(tmp_path):
    def encode_piece(piece, score, piece_type=1):
        """Serialise a piece in SentencePiece protobuf format. Piece types: 1 normal, 2 unknown, 3 control."""
        text = piece.encode()
        fields = (
            bytes([0x0A, len(text)])
            + text
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    pieces = [
        encode_piece(piece.decode().replace(" ", "▁"), score)
        for piece, score in VOCABULARY.items()
    ]
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(
        b"".join([encode_piece("<unk>", 0.0, 2), encode_piece("</s>", 0.0, 3), *pieces])
    )
    assert read_vocabulary(str(model_file)) == VOCABULARY


def test_untrained_score_equals_marginal_log_likelihood(spark):
    total = sum(map(math.exp, ALL_PIECES.values())) + math.exp(-4.0)
    marginal = (
        sum(weight(pieces, total) for pieces in segmentations(b" abab a bab"))
        * math.exp(-4.0)
        / total
    )
    scored_df = score_documents(
        make_dataframe(spark, [(1, "ABab\na  bab")]), VOCABULARY, em_steps=0
    )
    assert scored_df.first().score == pytest.approx(math.log10(marginal))


def test_counts_are_exact_regardless_of_frequent_word_limit(spark):
    rows = [*((n, make_text(n).title()) for n in range(30)), *make_edge_case_rows()]
    held_out_mask = [
        row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 1 for row in rows
    ]
    tokens_by_doc = [[*(row[1] or "").encode().lower().split(), None] for row in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(tokens_by_doc, held_out_mask)
        if not held_out
        for token in tokens
    )

    def compute_baseline_score(tokens):
        return sum(
            math.log10(
                (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            )
            for token in tokens
        )

    expected = [
        (
            row[0],
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            compute_baseline_score(tokens),
        )
        for row, held_out, tokens in zip(rows, held_out_mask, tokens_by_doc)
    ]
    low_limit_rows, high_limit_rows = (
        score_documents(
            make_dataframe(spark, rows), VOCABULARY, frequent_words=n
        ).collect()
        for n in (3, 100_000)
    )
    assert_same_rows([row[:6] for row in low_limit_rows], expected)
    assert_same_rows(low_limit_rows, high_limit_rows)


def test_training_improves_held_out_likelihood_for_same_language(spark):
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    same_lang_id, other_lang_id = [
        n for n in range(60) if zlib.crc32(str(n).encode()) % 5 == 1
    ][:2]
    docs_df = make_dataframe(
        spark,
        [
            (n, make_text(n, 300, "east" if n == other_lang_id else "north"))
            for n in range(60)
        ],
    )
    untrained_scores, trained_scores = (
        dict(
            score_documents(docs_df, vocabulary, em_steps=steps)
            .select("doc_id", "score")
            .collect()
        )
        for steps in (0, 2)
    )
    assert untrained_scores[same_lang_id] < trained_scores[same_lang_id] < 0
    assert trained_scores[other_lang_id] < 2 * trained_scores[same_lang_id]
