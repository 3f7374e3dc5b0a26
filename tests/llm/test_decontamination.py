"""Test leak detection against a brute-force alignment of every passage with every text. All edits are synthetic."""

import random

import pytest

from cartable.llm import decontamination, qgrams
from cartable.llm.decontamination import LeakRule, drop_leaks, find_leaks
from cartable.llm.qgrams import QGramIndex, code_points
from tests.llm.brute_force import min_substring_distance, min_passage_distance
from tests.llm.made_up import make_dataframe, make_edge_case_rows, make_text
from tests.support import assert_same_rows


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", f"ÿ{text[pos]}"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 20, 11])
def test_qgram_index_finds_all_matches_within_edit_budget(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(5)
    patterns = ["".join(rng.choices("abc", k=size)) for size in (20, 33, 47)] + [
        "ab" * 16
    ]
    budgets = [3, 7, 8, 0]
    index = QGramIndex(patterns, budgets, q=4)
    for _ in range(120):
        text = "".join(rng.choices("abc", k=rng.randrange(25)))
        text += apply_random_edits(rng, rng.choice(patterns), rng.randrange(12))
        matches = sorted(
            index.search(code_points(f"\n{text}\n")), key=lambda match: -match[2]
        )
        distances = enumerate(
            min_substring_distance(pattern, text) for pattern in patterns
        )
        assert {i: edits for i, _, edits in matches} == {
            i: edits for i, edits in distances if edits <= budgets[i]
        }


@pytest.mark.parametrize(
    "rule",
    [LeakRule(), LeakRule(edit_rate=0.2, passage_length=50, block_characters=200)],
)
def test_leaks_match_brute_force_alignment(spark, monkeypatch, rule):
    monkeypatch.setattr(decontamination, "CHARACTERS_AT_ONCE", 150)
    rng = random.Random(7)
    items = {
        n: make_text(f"item {n}", size, "south")
        for n, size in enumerate([2, 7, 16, 40])
    }
    texts = [
        f"{make_text(n, n % 7)}\n{apply_random_edits(rng, items[1 + n % 3], n)}  {make_text(-n, n % 4)}".upper()
        for n in range(36)
    ]
    texts += [items[0], items[1][:22], items[1][22:], items[3][:130]]
    expected = []
    for doc_id, text in enumerate(texts):
        normalised = " ".join(text.lower().split())
        eligible_ids = [n for n, item in items.items() if len(item) >= rule.min_length]
        distances = {
            n: min_passage_distance(
                item, normalised, rule.passage_length, rule.edit_rate
            )
            for n, item in items.items()
        }
        leaks = [(n, distances[n]) for n in eligible_ids if distances[n] is not None]
        item_ids = sorted({n for n, _ in leaks})
        expected.append(
            (
                doc_id,
                bool(item_ids),
                item_ids,
                len(item_ids),
                min((edits for _, edits in leaks), default=None),
            )
        )
    assert 10 < sum(row[1] for row in expected) < 35
    benchmark_df = make_dataframe(spark, list(items.items()), "benchmark")
    assert_same_rows(
        find_leaks(make_dataframe(spark, list(enumerate(texts))), benchmark_df, rule),
        expected,
    )


def test_detects_quote_at_every_offset(spark):
    rng = random.Random(9)
    item = make_text("quoted", 40, "south")
    quotes = [item[i : i + 80] for i in range(len(item) - 79)]
    edited = [
        apply_random_edits(rng, item[i : i + rng.randint(70, 130)], rng.randint(4, 16))
        for i in range(len(quotes))
    ]
    # Exceeds the edit budget for every 80-character window, but not for the full 100 characters.
    borderline = f"{item[30:75]}{'#' * 10}{item[85:130]}"
    texts = [
        f"{make_text(n, n % 5)} ({quote}) {make_text(-n, n % 3)}"
        for n, quote in enumerate([*quotes, *edited, borderline])
    ]
    expected = [
        min_passage_distance(item, " ".join(text.split()), 80, 0.1) for text in texts
    ]
    assert (
        set(expected[: len(quotes)]) == {0} and None in expected and expected[-1] == 10
    )
    leaks_df = find_leaks(
        make_dataframe(spark, list(enumerate(texts))),
        make_dataframe(spark, [(1, item)], "benchmark"),
    )
    assert_same_rows(leaks_df.select("doc_id", "edits"), list(enumerate(expected)))


def test_drop_leaks_handles_edge_cases_in_documents_and_benchmark(spark):
    items = [
        (1, None),
        (2, ""),
        *[(3, make_text("long", 30_000)[-200:])] * 2,
        (None, make_text("twice", 20)),
        (4, "z" * 90),
    ]
    docs_df = make_dataframe(spark, make_edge_case_rows())
    decontaminated_df = drop_leaks(docs_df, make_dataframe(spark, items, "benchmark"))
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(
        decontaminated_df.select("doc_id"),
        [row[:1] for row in make_edge_case_rows() if row[0] not in (9005, 9006, 9008)],
    )
    assert drop_leaks(docs_df, make_dataframe(spark, [], "benchmark")).count() == len(
        make_edge_case_rows()
    )
