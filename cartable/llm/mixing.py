"""Mixing a corpus to target shares of tokens per domain, where a document may belong to several domains in part."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    col,
    exp,
    explode_outer,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from cartable.llm.corpus import (
    bind_once,
    array_literal,
    row_key,
    text_or_empty,
    split_words,
)
from cartable.sources.scratch import materialise

MAX_DOMAINS = 64


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words, with equal priors.

    Words are far from independent, so a text counts as `evidence_words` average words of it at most. A text that
    mixes two domains then belongs to both, instead of wholly to the one with a word more.
    """

    domains: tuple[str, ...]
    log_frequencies: tuple[list[float], ...]
    buckets: int
    evidence_words: int

    @classmethod
    def fit(
        cls, labelled: DataFrame, *, buckets: int = 4096, evidence_words: int = 8
    ) -> DomainClassifier:
        """Learn from all rows of `text` and `domain`. Rows without a domain or without words teach nothing."""
        examples = labelled.filter(col("domain").isNotNull()).select(
            col("domain").cast("string"), explode_outer(_words()).alias("word")
        )
        counted = (
            examples.dropna()
            .groupBy("domain", _hash_bucket(col("word"), buckets))
            .count()
        )
        counts: dict[str, list[float]] = defaultdict(lambda: [0.5] * buckets)
        for domain, bucket, words in counted.limit(MAX_DOMAINS * buckets + 1).collect():
            counts[domain][bucket] += words
            if len(counts) > MAX_DOMAINS:
                raise ValueError(
                    f"the labelled rows name more than {MAX_DOMAINS} domains"
                )
        totals = {domain: sum(counts[domain]) for domain in sorted(counts)}
        logs = tuple(
            [round(math.log(words / total), 4) for words in counts[name]]
            for name, total in totals.items()
        )
        return cls(tuple(totals), logs, buckets, evidence_words)

    def membership(self) -> Column:
        """A struct of the text's `n_tokens`, its words, and its `posterior`, in the order of the domains."""

        def classify(buckets: Column) -> Column:
            discount = self.evidence_words / greatest(
                size(buckets), lit(self.evidence_words)
            )
            scores = transform(
                array_literal(list(self.log_frequencies), "array<array<double>>"),
                lambda logs: aggregate(
                    buckets, lit(0.0), lambda total, bucket: total + logs[bucket]
                )
                * discount,
            )
            return struct(
                size(buckets).cast("long").alias("n_tokens"),
                bind_once(scores, _softmax).alias("posterior"),
            )

        return bind_once(
            transform(_words(), lambda word: _hash_bucket(word, self.buckets)), classify
        )


@dataclass(frozen=True)
class Mixture:
    """A rate for every document: how many times it appears in the mix, on average.

    A gradient step moves each rate by the product of the document's posterior with one short vector. So the list of
    those vectors, `steps`, gives the rate of any document, and no rate has to be stored between steps.
    """

    classifier: DomainClassifier
    scale: float
    max_rate: float
    steps: tuple[list[float], ...] = ()

    def rate(self, posterior: Column) -> Column:
        def descend(rate: Column, step: Column) -> Column:
            moved = rate - _array_sum(
                zip_with(posterior, step, lambda share, excess: share * excess)
            )
            return least(greatest(moved, lit(0.0)), lit(float(self.max_rate)))

        start = lit(float(min(self.scale, self.max_rate)))
        return aggregate(
            array_literal(list(self.steps), "array<array<double>>"), start, descend
        )

    def apply(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """The mixed corpus: each row, with all its columns, as often as `copies` says. Nothing is shuffled."""
        rate = bind_once(
            self.classifier.membership(), lambda found: self.rate(found["posterior"])
        )
        # A plain explode would be given a filter that classifies every text a second time.
        copy = explode_outer(
            array_repeat(lit(0), sample_copy_count(rate, row_key(), seed))
        ).alias("copy")
        return (
            docs.select(struct("*").alias("row"), copy)
            .dropna(subset="copy")
            .select("row.*")
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float] | None = None,
    *,
    smoothing: float = 0.5,
    scale: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-5,
    max_steps: int = 200,
) -> tuple[Mixture, DataFrame]:
    """Fit rates whose expected tokens per domain match the target weights of `scale` times the corpus.

    Without `targets`, a domain weighs its share of the corpus to the power `smoothing`. With them, a domain that they
    leave out weighs 0, and a name that the classifier does not know is ignored.

    Projected gradient descent minimises the squared misses, each divided by the domain's tokens in the corpus, over
    rates between 0 and `max_rate`. With those weights, and rates measured by their tokens, a step of length 1 always
    descends. Each step is one aggregation. They end when no total moves by more than `tolerance` of the corpus, so
    targets out of reach give the closest mix.

    Returns the mixture and, per row, `key`, `n_tokens`, `posterior` and `rate`. A null or empty text has no tokens and
    belongs to all domains equally. Repeated rows all count. Without domains or tokens, every rate stays at `scale`.
    """
    rows = materialise(
        docs.select(row_key().alias("key"), inline(array(classifier.membership())))
    )
    mixture = Mixture(classifier, scale, max_rate)

    def expected_tokens(rate: Column) -> list[float]:
        weighted = rows.select((col("n_tokens") * rate).alias("tokens"), "posterior")
        shares = weighted.select(
            "tokens", posexplode("posterior").alias("domain", "share")
        )
        sums = dict(
            shares.groupBy("domain").agg(F.sum(col("tokens") * col("share"))).collect()
        )
        return [sums.get(domain, 0.0) for domain in range(len(classifier.domains))]

    present = expected_tokens(lit(1.0))
    if corpus := sum(present):
        wanted = [
            share * scale * corpus
            for share in _compute_target_shares(
                classifier.domains, present, targets, smoothing
            )
        ]
        reached = [tokens * min(scale, max_rate) for tokens in present]
        for _ in range(max_steps):
            step = [
                (now - goal) / max(tokens, 1.0)
                for now, goal, tokens in zip(reached, wanted, present)
            ]
            mixture = replace(mixture, steps=(*mixture.steps, step))
            before, reached = reached, expected_tokens(mixture.rate(col("posterior")))
            if (
                max(abs(now - then) for now, then in zip(reached, before))
                <= tolerance * corpus
            ):
                break
    return mixture, rows.withColumn("rate", mixture.rate(col("posterior")))


def sample_copy_count(rate: Column, key: Column, seed: int = 0) -> Column:
    """The rate made whole, up or down, by a draw that depends only on the row's key, so retries draw the same."""
    return floor(
        rate + shiftrightunsigned(xxhash64(key, lit(seed)), 11) / float(1 << 53)
    ).cast("int")


def _compute_target_shares(
    domains: Sequence[str],
    present: Sequence[float],
    targets: Mapping[str, float] | None,
    smoothing: float,
) -> list[float]:
    weights = (
        [tokens**smoothing for tokens in present]
        if targets is None
        else [targets.get(d, 0.0) for d in domains]
    )
    if min(weights) < 0 or not sum(weights):
        raise ValueError(
            f"the targets must not be negative, and one of {list(domains)} must have a weight"
        )
    return [weight / sum(weights) for weight in weights]


def _words() -> Column:
    return split_words(text_or_empty())


def _hash_bucket(word: Column, buckets: int) -> Column:
    return pmod(F.hash(word), lit(buckets))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _softmax(scores: Column) -> Column:
    odds = transform(scores, lambda score: exp(score - array_max(scores)))
    return bind_once(
        odds,
        lambda all_odds: transform(all_odds, lambda own: own / _array_sum(all_odds)),
    )
