"""Tests for the label model (simulated votes) and the classifier (held-out texts). All toxic text is synthetic."""

import random
import zlib

import numpy as np
import pytest

from cartable.llm.label_model import LabelModel
from cartable.llm.toxicity import _deduplicate_examples, fit_toxicity, score_held_out
from cartable.llm.voters import PATTERNS, with_pattern_votes
from tests.llm.made_up import (
    make_dataframe,
    make_edge_case_rows,
    make_text,
    replace_words,
    make_words,
)
from tests.support import assert_same_rows

KNOWN_TOXIC_TERMS = ["idiot", "moron", "pathetic", "scum", "shut up", "bastard"]
UNLISTED_TOXIC_TERMS = [f"grux{suffix}" for suffix in "a el ik on um ys".split()]


def text(seed, toxic_terms=()):
    words = make_words(seed, 50) + random.Random(seed).sample(
        toxic_terms, min(len(toxic_terms), 3)
    )
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_each_pattern_matches_only_expected_texts():
    expected = {
        "": set(),
        "You're such a grux": {"name_calling"},
        "you are such fun": set(),
        "STOP IT NOW!!!": {"shouting", "exclaiming"},
        "NASA and the ESA!!": set(),
        "what?!?": {"exclaiming"},
        "a gr**x": {"masked_word"},
        "a gr#xé here": {"masked_word"},
        "write to me@host.example, 2*x or #tag": set(),
        "calm " * 300_000 + "!!!": {"exclaiming"},
        "after the long one": set(),
    }
    votes = with_pattern_votes((doc, doc.encode()) for doc in expected)
    assert {
        doc: {name for i, name in enumerate(PATTERNS) if bitmask >> i & 1}
        for doc, _, bitmask in votes
    } == expected


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.3
    vote_probs = np.where(
        y_true[:, None],
        [0.8, 0.7, 0.6, 0.9, 0.75, 0.5],
        [0.05, 0.1, 0.02, 0.3, 0.1, 0.4],
    )
    votes = (rng.random(vote_probs.shape) < vote_probs).astype(int)
    votes = np.column_stack([votes, votes[:, 5], votes[:, 5]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), guess=patterns.mean(axis=1)
    )
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[column == 1].mean() for column in votes.T], abs=0.03
    )
    assert model.correlations[5, 6] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.mean(axis=1) > 0.5) == y_true
    ).mean() + 0.05


def test_held_out_texts_are_classified_correctly_without_label_leakage(spark):
    rows = [
        (n, text(n, {0: KNOWN_TOXIC_TERMS, 1: UNLISTED_TOXIC_TERMS}.get(n % 10, ())))
        for n in range(600)
    ]
    labels = [(n, 1, int(n % 10 < 2)) for n in range(400)] + [
        (0, None, None),
        (None, 1, 1),
        (9000, 1, 0),
    ]
    flipped = [
        (n, 1, 1 - toxic if zlib.crc32(str(n).encode()) % 3 == 1 else toxic)
        for n, _, toxic in labels[:400]
    ]
    docs_df = make_dataframe(spark, rows + make_edge_case_rows())
    scored, rescored = (
        score_held_out(docs_df, make_dataframe(spark, label_rows, "labels")).collect()
        for label_rows in (labels, flipped + labels[400:])
    )
    assert len(scored) == len(rows + make_edge_case_rows()) and all(
        0 < row.score < 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.predicted} == {
        n for n in range(600) if n % 10 < 2
    }
    assert_same_rows(
        *(
            [(row.doc_id, round(row.score, 3)) for row in result]
            for result in (scored, rescored)
        )
    )


def test_deduplicates_examples_without_merging_on_shared_boilerplate(spark):
    rows = [
        (n, f"{make_text('footer', 60, 'east')}\n{make_text(n, 40)}") for n in range(40)
    ]
    duplicates = [
        (100, rows[0][1]),
        (101, replace_words(rows[1][1], 80)),
        (102, ""),
        (103, ""),
    ]
    labels_df = make_dataframe(
        spark, [(n, 1, n % 2) for n in (*range(2, 40), 100, 101, 102)], "labels"
    )
    examples_df = _deduplicate_examples(
        make_dataframe(spark, rows + duplicates), labels_df
    ).select("key.doc_id", "toxic")
    assert_same_rows(
        examples_df, [(n, n % 2 == 1) for n in (*range(2, 40), 100, 101, 102)]
    )


def test_classifier_trains_on_weak_labels_only(spark):
    rows = [(n, text(n, KNOWN_TOXIC_TERMS if n % 5 == 0 else ())) for n in range(400)]
    model = fit_toxicity(
        make_dataframe(spark, rows), make_dataframe(spark, [], "labels")
    )
    unseen_rows = [
        (1, text("a", KNOWN_TOXIC_TERMS)),
        (2, text("b", ["imbecile", "vermin", "get lost"])),
        (3, text("c")),
    ]
    scores = dict(model.score(make_dataframe(spark, unseen_rows)).collect())
    assert scores[1] > 0.9 and scores[2] > 5 * scores[3] and scores[3] < 0.05
