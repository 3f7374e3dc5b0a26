"""Score documents by their likelihood under a subword model that marginalises over all segmentations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    when,
)

from cartable.llm.corpus import is_held_out, text_bytes
from cartable.llm.lattice import Lattice
from cartable.llm.tasks import chunk_by_weight, map_rows
from cartable.sources.scratch import materialise

COUNTER_FLUSH_THRESHOLD = 600_000
BYTES_AT_ONCE = 1 << 19
# Longer words are left out of the frequent-word lookup sent to every task, so its size in bytes is bounded too.
FREQUENT_WORD_BYTES = 32
SUM_COLUMNS = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    vocabulary: Mapping[bytes, float],
    *,
    folds: int = 5,
    em_steps: int = 2,
    prior_pieces: float = 10_000.0,
    frequent_words: int = 200_000,
) -> DataFrame:
    """Score every document with a model trained on all but one of `folds` folds.

    Each text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. `score` is the log10
    of its probability, summed over all segmentations into vocabulary pieces and single bytes. Pieces don't cross word
    boundaries, so the sum is computed once per distinct word. The vocabulary's log-weights initialise the model and act
    as a prior with a total pseudocount of `prior_pieces`. `em_steps` iterations of expectation-maximisation fit the
    weights to the training words; the pieces stay fixed. `base_score` is a baseline log10 probability from word counts
    with add-0.5 smoothing.

    Returns, per row: `doc_id`, `held_out`, `n_tokens` (words plus EOS), `n_known` (tokens seen in training),
    `train_tokens`, `base_score`, `score` and per-token `perplexity`. Null text is treated as empty, leaving only EOS.
    Duplicate rows are each counted and scored, and rows with a null id are used for training.

    The scores of the top `frequent_words` words are sent to every task to avoid shuffling hot keys. All other words
    get their scores from a join, so this setting affects only the query plan.
    """
    texts = docs.select(
        col("doc_id").cast("long"), is_held_out(folds).alias("held_out"), text_bytes()
    )
    partial_counts = map_rows(
        texts, _count_words, "word binary, trained long, seen long"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("trained", "seen")]
    word_counts = materialise(partial_counts.groupBy("word").agg(*sum_exprs))
    is_eos = length("word") == 0
    totals = word_counts.agg(
        F.sum("trained"),
        count_if(col("trained") > 0),
        F.sum(when(is_eos, col("trained"))),
    )
    num_tokens, num_distinct, num_eos = (total or 0 for total in totals.first())

    pieces, prior = _build_prior(vocabulary)
    lattice = Lattice(pieces)
    log_weights = np.log(prior)
    for _ in range(em_steps):
        piece_counts = (
            np.append(
                _compute_expected_counts(
                    word_counts.filter(~is_eos), lattice, log_weights[:-1]
                ),
                num_eos,
            )
            + prior_pieces * prior
        )
        log_weights = np.log(piece_counts / piece_counts.sum())

    word_scores = materialise(
        _score_words(word_counts, lattice, log_weights)
    ).withColumns(
        {
            "n_known": (col("trained") > 0).cast("double"),
            "base_score": log10(
                (col("trained") + 0.5) / (num_tokens + 0.5 * (num_distinct + 1))
            ),
        }
    )
    return _sum_per_document(texts, word_scores, frequent_words).select(
        "doc_id",
        "held_out",
        "n_tokens",
        col("n_known").cast("long"),
        lit(num_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _tokenize(text: bytes) -> list[bytes]:
    """Split text into lowercase words and append an empty token as EOS."""
    return [*text.lower().split(), b""]


def _count_words(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each word's partial counts in training rows and in all rows, flushing whenever the counters fill up."""
    counters = {False: Counter(), True: Counter()}

    def flush() -> Iterator[tuple]:
        yield from (
            (word, count, count + counters[True].pop(word, 0))
            for word, count in counters[False].items()
        )
        yield from ((word, 0, count) for word, count in counters[True].items())
        counters.update({False: Counter(), True: Counter()})

    for _, held_out, text in rows:
        counters[held_out].update(_tokenize(text))
        if sum(map(len, counters.values())) > COUNTER_FLUSH_THRESHOLD:
            yield from flush()
    yield from flush()


def _build_prior(vocabulary: Mapping[bytes, float]) -> tuple[list[bytes], np.ndarray]:
    """Return the pieces, including all single bytes, and their prior probabilities with that of EOS appended."""
    min_score = min(vocabulary.values(), default=0.0)
    scores = {bytes([value]): min_score for value in range(256)} | dict(vocabulary)
    weights = np.exp(np.array([*scores.values(), min_score]) - max(scores.values()))
    return list(scores), weights / weights.sum()


def _batch_by_length(rows: Iterator[tuple]) -> Iterator[tuple[list[tuple], np.ndarray]]:
    """Yield batches of rows with equal word length, each with a byte matrix of its space-prefixed words."""
    for chunk in chunk_by_weight(rows, lambda row: len(row[0]) + 1, BYTES_AT_ONCE):
        batches = defaultdict(list)
        for row in chunk:
            batches[len(row[0])].append(row)
        for batch in batches.values():
            yield batch, np.frombuffer(
                b" " + b" ".join([row[0] for row in batch]), np.uint8
            ).reshape(len(batch), -1)


def _compute_expected_counts(
    word_counts: DataFrame, lattice: Lattice, log_weights: np.ndarray
) -> np.ndarray:
    def compute_partition_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        piece_counts = np.zeros(len(log_weights))
        for batch, words in _batch_by_length(rows):
            piece_counts += lattice.expected_counts(
                words, np.array([count for _, count in batch]), log_weights
            )
        return zip(
            np.flatnonzero(piece_counts).tolist(),
            piece_counts[piece_counts > 0].tolist(),
        )

    partial_counts = map_rows(
        word_counts.filter("trained > 0").select("word", "trained"),
        compute_partition_counts,
        "piece int, uses double",
    )
    totals = np.zeros(len(log_weights))
    for piece_id, piece_count in partial_counts.groupBy("piece").sum("uses").collect():
        totals[piece_id] = piece_count
    return totals


def _score_words(
    word_counts: DataFrame, lattice: Lattice, log_weights: np.ndarray
) -> DataFrame:
    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch, words in _batch_by_length(rows):
            log_probs = (
                lattice.log_probabilities(words, log_weights[:-1])
                if batch[0][0]
                else log_weights[-1:]
            )
            yield from (
                (*row, score)
                for row, score in zip(batch, (log_probs / math.log(10)).tolist())
            )

    return map_rows(
        word_counts,
        score_partition,
        "word binary, trained long, seen long, score double",
    )


def _sum_per_document(
    texts: DataFrame, word_scores: DataFrame, frequent_words: int
) -> DataFrame:
    short_words = word_scores.filter(length("word") <= FREQUENT_WORD_BYTES)
    lookup_table = (
        short_words.orderBy(desc("seen"), "word")
        .limit(frequent_words)
        .select("word", *SUM_COLUMNS)
        .toArrow()
    )
    lookup_words = lookup_table["word"].to_pylist()
    # The last row is an all-zero default for words that are not in the lookup table.
    lookup_values = np.column_stack(
        [np.append(lookup_table[name].to_numpy(), 0.0) for name in SUM_COLUMNS]
    )

    def sum_frequent_scores(rows: Iterator[tuple]) -> Iterator[tuple]:
        word_to_idx = {word: idx for idx, word in enumerate(lookup_words)}
        for doc_id, held_out, text in rows:
            tokens = _tokenize(text)
            indices = np.fromiter(
                map(word_to_idx.get, tokens, repeat(-1)), np.intp, len(tokens)
            )
            rare_words = [tokens[i] for i in np.flatnonzero(indices < 0).tolist()]
            yield doc_id, held_out, len(tokens), rare_words, *lookup_values.take(
                indices, axis=0
            ).sum(axis=0).tolist()

    schema = (
        "doc_id long, held_out boolean, n_tokens long, rare array<binary>, "
        + " double, ".join(SUM_COLUMNS)
        + " double"
    )
    partial_sums = materialise(
        map_rows(texts, sum_frequent_scores, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_scores = partial_sums.select("row", explode("rare").alias("word")).join(
        word_scores, "word"
    )
    rare_sums = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in SUM_COLUMNS)
    )
    return partial_sums.join(rare_sums, "row", "left").withColumns(
        {name: col(name) + coalesce(f"rare_{name}", lit(0.0)) for name in SUM_COLUMNS}
    )
