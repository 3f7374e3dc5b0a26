"""A unigram subword model that marginalises over all segmentations of a word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from sentencepiece import SentencePieceProcessor

# Log-probabilities are above this threshold; models that store ranks as scores go far below it.
MIN_LOG_PROBABILITY = -100.0


def read_vocabulary(model_file: str) -> dict[bytes, float]:
    """Read the pieces and log-weights of a SentencePiece model, replacing the word boundary marker with a space.

    A unigram model's scores are already log-weights. A BPE model's scores are only ranks, so they are converted using
    Zipf's law: weight is inversely proportional to rank.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.median(scores) < MIN_LOG_PROBABILITY:
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    return {
        model.id_to_piece(piece_id).replace("▁", " ").encode(): score
        for piece_id, score in zip(ids, scores.tolist())
    }


class Lattice:
    """A lattice of the segmentations of words into `pieces`, which must include all 256 single bytes.

    Words are passed as the rows of a byte matrix, so they have equal length and are processed as a batch.
    `log_weights` holds the natural log of each piece's probability.
    """

    def __init__(self, pieces: Sequence[bytes]):
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        )
        prefixes.sort(key=len)
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # A trie stored in two arrays. States are numbered so that transition i, in sorted order, leads to state i + 1.
        self._steps = np.array(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
            + [1 << 62]
        )
        self._piece_at = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def log_probabilities(
        self, words: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each word's probability, summed over its segmentations."""
        return self._forward(self._edges(words), np.append(log_weights, -np.inf))[
            words.shape[1]
        ]

    def expected_counts(
        self, words: np.ndarray, counts: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighting words by `counts`."""
        edges = self._edges(words)
        padded_weights = np.append(log_weights, -np.inf)
        length, depth, _ = edges.shape
        forward = self._forward(edges, padded_weights)
        backward = np.full_like(forward, -np.inf)
        backward[length] = np.log(counts) - forward[length]
        log_counts = np.empty(edges.shape)
        for start in reversed(range(length)):
            suffix_scores = (
                padded_weights[edges[start]] + backward[start + 1 : start + 1 + depth]
            )
            backward[start] = np.logaddexp.reduce(suffix_scores)
            log_counts[start] = forward[start] + suffix_scores
        is_valid = edges >= 0
        return np.bincount(
            edges[is_valid], np.exp(log_counts[is_valid]), len(log_weights)
        )

    def _edges(self, words: np.ndarray) -> np.ndarray:
        """Return the id of the piece matching each byte span, or -1, indexed by [start, size - 1, word]."""
        num_words, length = words.shape
        flat_bytes = words.T.ravel()
        positions = np.arange(flat_bytes.size)
        states = flat_bytes.astype(np.int64) + 1
        levels = []
        while len(positions):
            levels.append(np.full(flat_bytes.size, -1, np.int32))
            levels[-1][positions] = self._piece_at[states]
            num_in_bounds = np.searchsorted(
                positions, flat_bytes.size - len(levels) * num_words
            )
            transitions = (
                states[:num_in_bounds] << 8
                | flat_bytes[positions[:num_in_bounds] + len(levels) * num_words]
            )
            indices = np.searchsorted(self._steps, transitions)
            is_match = self._steps[indices] == transitions
            positions = positions[:num_in_bounds][is_match]
            states = indices[is_match] + 1
        return np.stack([level.reshape(length, num_words) for level in levels], axis=1)

    @staticmethod
    def _forward(edges: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word prefix, indexed by [prefix length, word]."""
        length, depth, num_words = edges.shape
        forward = np.full((length + depth + 1, num_words), -np.inf)
        forward[0] = 0.0
        for start in range(length):
            end_scores = forward[start + 1 : start + 1 + depth]
            np.logaddexp(
                end_scores,
                forward[start] + log_weights[edges[start]],
                out=end_scores,
                where=edges[start] >= 0,
            )
        return forward
