"""Brute-force reference implementations of the operators."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np

from cartable.definitions import render_definition
from tests.llm.made_up import to_arrow_table


def run_reference_sql(name: str, rows: list[tuple]) -> list[tuple]:
    return (
        duckdb.connect()
        .register("documents", to_arrow_table("documents", rows))
        .sql(render_definition(name))
        .fetchall()
    )


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def cluster_by_jaccard(sets: Sequence[set], threshold: str) -> list[int]:
    """Link sets that meet the Jaccard threshold and label each with the lowest index in its connected component."""
    component_ids = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and len(a & b) >= Fraction(threshold) * (len(a) + len(b) - len(a & b)):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


def min_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    costs = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (pattern_char != text_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def min_passage_distance(
    item: str, text: str, min_length: int, edit_rate: float
) -> int | None:
    """Return the minimum edit distance over item passages that match the text within `edit_rate`, or None.

    A passage is any substring of at least `min_length` characters, or the whole item if it is shorter.
    """
    item_chars = np.array(list(item))[:, None]
    positions = np.arange(len(text) + 1)
    costs = np.zeros((len(item), len(positions)), int)
    distances = []
    for length in range(1, len(item) + 1):
        prev_costs = costs[: len(item) - length + 1]
        costs = prev_costs + 1
        costs[:, 1:] = np.minimum(
            costs[:, 1:],
            prev_costs[:, :-1] + (item_chars[length - 1 :] != np.array(list(text))),
        )
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
        if (
            length >= min(min_length, len(item))
            and costs.min() <= Fraction(str(edit_rate)) * length
        ):
            distances.append(int(costs.min()))
    return min(distances, default=None)
