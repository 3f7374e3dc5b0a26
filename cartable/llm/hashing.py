"""Word and n-gram hashes that are deterministic across processes."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic pseudo-random odd 64-bit integers."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * GOLDEN_GAMMA
    ) | np.uint64(1)


def hash_strings(strings: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    return hash_strings(text.lower().split())


def hash_ngrams(word_hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Hash each n-gram, where n is `len(multipliers)`. Shorter input gives one hash, and empty input gives none."""
    return (
        np.correlate(word_hashes, multipliers[: len(word_hashes)])
        if len(word_hashes)
        else word_hashes
    )


def shingle_set(word_hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the distinct values of `hash_ngrams` in ascending order."""
    ngram_hashes = np.sort(hash_ngrams(word_hashes, multipliers))
    return ngram_hashes[is_run_start(ngram_hashes)]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum or maximum of each sliding window of `width` values in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values
