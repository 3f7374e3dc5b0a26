"""Approximate multi-pattern search using a q-gram lemma filter followed by banded alignment.

An edit changes at most q of a pattern's q-grams, so a substring within k edits of a pattern of m characters shares
at least m + 1 - q(k + 1) of them, all on k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991).
The same holds for any window of a pattern, so shared q-grams are counted in sliding windows along each band.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from cartable.llm.hashing import is_run_start, generate_odd_multipliers

HITS_AT_ONCE = 1 << 20
REGION_BATCH_SIZE = 4096
SLOTS_PER_GRAM = 32


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class QGramIndex:
    """Q-gram index of patterns, each with an edit budget (maximum edit distance).

    `q` must be small enough that every pattern retains an intact q-gram after any edits within its budget.

    Patterns are matched in full unless each has a row of `lengths` and a corresponding row of `budgets`. In that case,
    every window of one of those lengths is matched, at any offset in the pattern, within the budget for that length.
    """

    def __init__(
        self,
        patterns: Sequence[str],
        budgets: Sequence,
        q: int,
        lengths: Sequence | None = None,
    ):
        self._factors = generate_odd_multipliers(q, seed=5).astype(np.uint32)
        sizes = np.array([len(pattern) for pattern in patterns])
        self._lengths = np.reshape(
            sizes if lengths is None else lengths, (len(patterns), -1)
        ).T
        self._budgets = np.reshape(budgets, (len(patterns), -1)).T
        self._needed = self._lengths + 1 - q * (self._budgets + 1)
        # Offsets are character positions in the concatenation of all patterns.
        self._letters = code_points("".join(patterns))
        self._owners = np.repeat(np.arange(len(patterns)), sizes)
        self._ends = np.cumsum(sizes)
        self._starts = self._ends - sizes
        # Diagonals are grouped into strips. A band is two strips, so any alignment within budget lies in one band.
        self._strip_bits = int(self._budgets.max()).bit_length()

        gram_counts = sizes - q + 1
        self._slot_bits = (int(gram_counts.sum()) * SLOTS_PER_GRAM).bit_length()
        slots = np.concatenate(
            [self._slots(code_points(pattern)) for pattern in patterns]
        )
        self._offsets = _concat_ranges(self._starts, gram_counts)[np.argsort(slots)]
        self._bounds = np.zeros((1 << self._slot_bits) + 1, np.int32)
        np.add.at(self._bounds, slots + 1, 1)
        self._taken = self._bounds[1:] > 0
        np.cumsum(self._bounds, out=self._bounds)

    def search(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (pattern index, end in text, edit distance) for the best match within budget per offset and band."""
        for hits in self._hits(text):
            for windows in self._windows(hits):
                offsets, diagonals = self._with_matching_core(text, *windows)
                for start in range(0, len(offsets), REGION_BATCH_SIZE):
                    batch = slice(start, start + REGION_BATCH_SIZE)
                    pattern_ids = self._owners[offsets[batch]]
                    lengths = self._lengths[:, pattern_ids]
                    budgets = np.where(
                        offsets[batch] + lengths <= self._ends[pattern_ids],
                        self._budgets[:, pattern_ids],
                        -1,
                    )
                    ends, edits = self._align(
                        text, offsets[batch], diagonals[batch], lengths, budgets
                    )
                    yield from zip(
                        *(
                            values[edits >= 0].tolist()
                            for values in (pattern_ids, ends, edits)
                        )
                    )

    def _slots(self, text: np.ndarray) -> np.ndarray:
        """Return the hash slot of each q-gram. Collisions only let more candidate regions through the filter."""
        count = max(len(text) - len(self._factors) + 1, 0)
        hashes = np.zeros(count, np.uint32)
        for offset, multiplier in enumerate(self._factors):
            hashes += text[offset : offset + count] * multiplier
        return hashes >> 32 - self._slot_bits

    def _hits(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted batches of q-gram hits packed as `(band << 32) + offset`, each hit once in both its bands."""
        slots = self._slots(text)
        positions = np.flatnonzero(self._taken.take(slots))
        slot_starts = self._bounds.take(slots[positions])
        counts = self._bounds.take(slots[positions] + 1) - slot_starts
        batch_starts = np.flatnonzero(
            is_run_start(2 * np.cumsum(counts) // HITS_AT_ONCE)
        ).tolist()
        max_match_length = int((self._lengths + self._budgets).max())
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(positions)]):
            batch = slice(
                start,
                np.searchsorted(positions, positions[stop - 1] + max_match_length),
            )
            offsets = self._offsets[_concat_ranges(slot_starts[batch], counts[batch])]
            hits = (
                np.repeat(positions[batch], counts[batch]) - offsets
                >> self._strip_bits
                << 32
            ) + offsets
            yield np.sort(np.concatenate([hits, hits - (1 << 32)]))

    def _windows(
        self, hits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the offsets, first diagonals and maximum budgets of windows with enough q-gram hits in one band."""
        q = len(self._factors)
        min_hits = int(self._needed.min())
        hit_spans = hits[min_hits - 1 :] - hits[: max(len(hits) - min_hits + 1, 0)]
        candidate_indices = np.flatnonzero(hit_spans <= self._lengths.max() - q)
        for start in range(0, len(candidate_indices), REGION_BATCH_SIZE):
            # Assign each window to its first hit: it starts after the previous hit and covers the last required hit.
            first_idx = candidate_indices[start : start + REGION_BATCH_SIZE]
            offsets = hits[first_idx] & 0xFFFFFFFF
            pattern_ids = self._owners[offsets]
            lengths = self._lengths[:, pattern_ids]
            last_idx = first_idx + self._needed[:, pattern_ids] - 1
            slack = np.where(
                last_idx < len(hits),
                lengths - q - (hits.take(last_idx, mode="clip") - hits[first_idx]),
                -1,
            )
            gaps = np.where(
                first_idx > 0, hits[first_idx] - hits[first_idx - 1] - 1, offsets
            )
            min_starts = np.maximum(
                offsets - np.minimum(slack.max(axis=0), gaps), self._starts[pattern_ids]
            )
            max_starts = np.minimum(
                offsets, self._ends[pattern_ids] - lengths.min(axis=0)
            )
            counts = np.maximum(max_starts - min_starts + 1, 0)
            if counts.any():
                diagonals = hits[first_idx] >> 32 << self._strip_bits
                budgets = np.where(slack >= 0, self._budgets[:, pattern_ids], -1).max(
                    axis=0
                )
                yield _concat_ranges(min_starts, counts), np.repeat(
                    diagonals, counts
                ), np.repeat(budgets, counts)

    def _with_matching_core(
        self,
        text: np.ndarray,
        offsets: np.ndarray,
        diagonals: np.ndarray,
        budgets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune groups of adjacent windows whose overlap (core) is already over budget, using one alignment each."""
        pattern_ids = self._owners[offsets]
        min_lengths = self._lengths.min(axis=0)[pattern_ids]
        is_group_start = (
            is_run_start(diagonals)
            | is_run_start(pattern_ids)
            | is_run_start(2 * offsets // min_lengths)
        )
        group_starts = np.flatnonzero(is_group_start)
        core_offsets = np.maximum.reduceat(offsets, group_starts)
        lengths = offsets[group_starts] + min_lengths[group_starts] - core_offsets
        max_budgets = np.maximum.reduceat(budgets, group_starts)
        _, edits = self._align(
            text,
            core_offsets,
            diagonals[group_starts],
            lengths[None],
            max_budgets[None],
        )
        is_candidate = edits[np.cumsum(is_group_start) - 1] >= 0
        return offsets[is_candidate], diagonals[is_candidate]

    def _align(
        self,
        text: np.ndarray,
        offsets: np.ndarray,
        diagonals: np.ndarray,
        lengths: np.ndarray,
        budgets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end and edit distance at the shortest length within budget for each offset and band, or -1.

        The alignment advances one pattern character at a time and drops a window once it exceeds all its budgets.
        """
        band = np.arange(2 << self._strip_bits, dtype=np.int32)[:, None]
        costs = np.zeros((len(band), len(offsets)), np.int32)
        ends, min_edits = np.full((2, len(offsets)), -1)
        active = np.arange(len(offsets))
        aligned_length = 0
        while len(active):
            pos = offsets[active] + aligned_length
            next_costs = costs + (
                text.take(diagonals[active] + pos + band, mode="clip")
                != self._letters[pos]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for shift in (1 << bit for bit in range(self._strip_bits)):
                np.minimum(
                    next_costs[shift:],
                    next_costs[:-shift] + shift,
                    out=next_costs[shift:],
                )
            costs = next_costs
            aligned_length += 1
            edits = costs.min(axis=0)
            within_budget = edits <= budgets
            matched = (within_budget & (lengths == aligned_length)).any(axis=0)
            pending = (within_budget & (lengths > aligned_length)).any(
                axis=0
            ) & ~matched
            if not pending.all():
                ends[active[matched]] = (
                    diagonals[active[matched]]
                    + pos[matched]
                    + 1
                    + costs[:, matched].argmin(axis=0)
                )
                min_edits[active[matched]] = edits[matched]
                active = active[pending]
                costs, lengths, budgets = (
                    matrix.compress(pending, axis=1)
                    for matrix in (costs, lengths, budgets)
                )
        return ends, min_edits


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - counts), counts)
