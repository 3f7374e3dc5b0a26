"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from cartable.llm.hashing import GOLDEN_GAMMA, is_run_start, sliding_extreme

# Rolling hash window size, in bytes.
GRAM_LENGTH = 8
BYTES_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class PrefixFreeParser:
    """Split text into phrases so that every substring of `length` bytes contains a complete phrase.

    A trigger is a window whose minimum rolling hash is its first or last. This depends only on the window, so equal
    substrings are parsed identically, and it guarantees a trigger in any `gap` consecutive positions of any text. A
    phrase spans from the start of one trigger to the end of the next, so no phrase suffix is a proper prefix of another.
    """

    length: int

    def __post_init__(self) -> None:
        if self.length < 2 * GRAM_LENGTH:
            raise ValueError(f"the length must be at least {2 * GRAM_LENGTH} bytes")

    @property
    def gap(self) -> int:
        return (self.length - GRAM_LENGTH + 1) // 3

    @property
    def trigger_bytes(self) -> int:
        return self.gap + GRAM_LENGTH

    def triggers(self, text: bytes) -> np.ndarray:
        """Return the start offsets of the triggers in a text of at least `length` bytes."""
        offsets = []
        for start in range(0, len(text) - self.trigger_bytes + 1, BYTES_AT_ONCE):
            count = min(BYTES_AT_ONCE + self.gap, len(text) - GRAM_LENGTH + 1 - start)
            hashes = (
                np.ndarray(count, "<u8", text, start, strides=1) * GOLDEN_GAMMA >> 32
            ).astype(np.uint32)
            edge_minima = np.minimum(hashes[: -self.gap], hashes[self.gap :])
            offsets.append(
                start
                + np.flatnonzero(
                    edge_minima == sliding_extreme(np.minimum, hashes, self.gap + 1)
                )
            )
        return np.concatenate(offsets).astype(np.int32)

    def parse(
        self, text: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end offsets of each phrase and of its context.

        A phrase's context covers all `length`-byte substrings in which it is the first complete phrase.
        """
        triggers = self.triggers(text)
        starts = np.append(np.int32(0), triggers[:-1] + 1)
        count = np.searchsorted(starts, len(text) - self.length, "right")
        ends = np.minimum(triggers[:count] + self.length, len(text))
        return (
            triggers[:count],
            triggers[1 : count + 1] + self.trigger_bytes,
            starts[:count],
            ends,
        )

    def corpus_order(
        self, contexts: Sequence[bytes], phrase_offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Sort the `length`-byte substrings of the contexts, given the byte offset of the phrase in each context.

        Each substring is a phrase suffix followed by a parse suffix. The parse suffixes are sorted once; their byte
        order equals their phrase order because phrases are prefix-free. The phrase suffixes are ranked by prepending
        one byte at a time. The pair of ranks then orders the substrings without comparing them directly.

        For each distance from the phrase, yields the distance, the indices of the contexts with a substring starting
        there (sorted by that substring), and a mask of the substrings that equal their predecessor.
        """
        parse_order, lcp = self._parse_suffix_array(
            [text[pos:] for text, pos in zip(contexts, phrase_offsets.tolist())]
        )
        reversed_prefixes = _to_byte_matrix(
            [text[:pos][::-1] for text, pos in zip(contexts, phrase_offsets.tolist())],
            self.gap,
        )
        min_distances = self.length - (
            np.array([len(text) for text in contexts]) - phrase_offsets
        )

        parse_ranks = np.arange(len(contexts))
        phrase_ranks = np.zeros(len(contexts), np.intp)
        for distance in range(phrase_offsets.max() + 1):
            if distance:
                active = np.flatnonzero(
                    phrase_offsets[parse_order[parse_ranks]] >= distance
                )
                first_bytes = reversed_prefixes[
                    parse_order[parse_ranks[active]], distance - 1
                ]
                sort_order = np.argsort(first_bytes, kind="stable")
                parse_ranks = parse_ranks[active[sort_order]]
                phrase_ranks = phrase_ranks[active[sort_order]]
                phrase_ranks = np.cumsum(
                    is_run_start(first_bytes[sort_order]) | is_run_start(phrase_ranks)
                )
            in_bounds = min_distances[parse_order[parse_ranks]] <= distance
            tail_ranks = np.cumsum(lcp < self.length - distance)[parse_ranks[in_bounds]]
            yield distance, parse_order[parse_ranks[in_bounds]], ~(
                is_run_start(phrase_ranks[in_bounds]) | is_run_start(tail_ranks)
            )

    def _parse_suffix_array(
        self, suffixes: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and its longest common prefix (LCP) array, with lengths in bytes."""
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        sizes = np.array([len(suffixes[i]) for i in order])
        matrix = _to_byte_matrix([suffixes[i] for i in order], self.length + 1)
        mismatches = matrix[1:] != matrix[:-1]
        mismatches[:, -1] = True
        return (
            np.array(order),
            np.r_[
                0,
                np.minimum(
                    mismatches.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1])
                ),
            ],
        )


def _to_byte_matrix(strings: list[bytes], width: int) -> np.ndarray:
    return np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
