"""Weakly supervised toxicity scoring: voters (labelling functions), a label model and a classifier on its labels."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exp,
    getbit,
    lit,
    map_from_arrays,
    posexplode,
    struct,
)

from cartable.llm.corpus import (
    array_literal,
    is_held_out,
    prepare_join_side,
    select_keyed_texts,
    join_texts,
)
from cartable.llm.label_model import LabelModel
from cartable.llm.near_duplicates import assign_duplicate_clusters
from cartable.llm.voters import (
    PATTERNS,
    mine_terms,
    apply_voters,
    voter_names,
    build_lexicons,
)
from cartable.sources.scratch import materialise

EXAMPLES_PER_TASK = 25_000
# L2 regularisation strength, relative to the loss summed over all examples.
L2_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model whose only features are the terms in a text and the voters that fire on it."""

    lexicons: Mapping[str, Sequence[str]]
    label_model: LabelModel
    terms: Sequence[str]
    weights: Sequence[float]
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 per row. Null or empty text is scored from the intercept alone."""
        feature_names = array_literal(
            [*self.terms, *voter_names(self.lexicons)], "array<string>"
        )
        weights = map_from_arrays(
            feature_names, array_literal(list(self.weights), "array<double>")
        )
        log_odds = aggregate(
            "signs", lit(self.intercept), lambda acc, feature: acc + weights[feature]
        )
        features_df = _extract_features(
            select_keyed_texts(docs), self.lexicons, self.terms
        )
        return features_df.select(
            "key.doc_id", (1 / (1 + exp(-log_odds))).alias("score")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_terms: int = 2000,
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Train a toxicity model on `docs` and `labels` (`doc_id`, `toxic`). Labels may be sparse or empty.

    1. Mine up to `max_terms` words and stems from the labelled texts to supplement the seed lexicons and patterns.
    2. Apply all voters to the corpus. A label model learns their accuracies and correlations from the vote pattern
       counts and assigns each text a probability of being toxic. The number of voters bounds the number of patterns.
    3. Fit a logistic regression to these soft labels, using the votes and individual terms re-mined against the soft
       labels as features. It trains on at most `max_examples` texts, sampled by hash.

    Exact and near duplicates count once throughout; otherwise all their words would appear to predict their label.
    Null labels are ignored, and a document with conflicting labels is treated as toxic.
    """
    examples_df = _deduplicate_examples(docs, labels)
    labelled_df = examples_df.dropna(subset="toxic")
    lexicons = build_lexicons(
        mine_terms(docs, labelled_df, max_terms, precision=0.9, evidence=12.0)
    )

    votes_df = (
        apply_voters(select_keyed_texts(docs), lexicons)
        .select("key", "votes")
        .distinct()
    )
    example_votes_df = materialise(votes_df.join(examples_df, "key"))
    label_model, posteriors_df = _fit_label_model(
        example_votes_df, voter_names(lexicons)
    )
    soft_label = coalesce(col("toxic").cast("double"), "posterior").alias("belief")
    sorted_df = example_votes_df.join(posteriors_df, "votes").orderBy("key.text_hash")
    sample_df = materialise(sorted_df.limit(max_examples).select("key", soft_label))

    hard_labels_df = sample_df.select("key", (col("belief") >= 0.5).alias("toxic"))
    terms = mine_terms(docs, hard_labels_df, max_terms, precision=0.6, evidence=9.0)
    features_df = (
        _extract_features(join_texts(docs, sample_df.select("key")), lexicons, terms)
        .distinct()
        .join(sample_df, "key")
    )
    weights, intercept = _fit_logistic(
        materialise(features_df), [*terms, *voter_names(lexicons)]
    )
    return ToxicityModel(lexicons, label_model, terms, weights, intercept)


def score_held_out(
    docs: DataFrame, labels: DataFrame, *, folds: int = 3, threshold: float = 0.7
) -> DataFrame:
    """Train without the held-out fold's labels and return `doc_id`, `held_out`, `score` and `predicted` per row.

    Duplicate rows each get the same result. Rows with a null id have no label and are scored like any other.
    """
    scores_df = fit_toxicity(docs, labels.filter(~is_held_out(folds))).score(docs)
    predicted = (col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id",
        is_held_out(folds).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `key` and `toxic` for one text per cluster of confirmed near duplicates, preferring labelled texts."""
    doc_labels = prepare_join_side(
        labels.groupBy("doc_id").agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    representative = F.min(
        struct(col("toxic").isNull(), "key.text_hash", "key", "toxic")
    ).alias("choice")
    deduped_df = (
        assign_duplicate_clusters(docs)
        .join(doc_labels, col("key.doc_id") == doc_labels["doc_id"], "left")
        .groupBy("family")
        .agg(representative)
    )
    return materialise(deduped_df.select("choice.key", "choice.toxic"))


def _fit_label_model(
    votes_df: DataFrame, voters: Sequence[str]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with a broadcast lookup table of the `posterior` for each `votes` pattern."""
    pattern_counts = (
        votes_df.groupBy("votes", col("toxic").cast("double").alias("toxic"))
        .count()
        .toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("toxic", "ascending")]
    )
    bitmasks, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    vote_matrix = bitmasks[:, None] >> np.arange(len(voters)) & 1
    is_toxic_lexicon = [name not in PATTERNS and name != "courtesy" for name in voters]
    initial_probs = np.where(vote_matrix[:, is_toxic_lexicon].any(axis=1), 0.99, 0.001)
    model = LabelModel.fit(vote_matrix, counts, labels, initial_probs, trust=0.25)
    unique_bitmasks, first_indices = np.unique(bitmasks, return_index=True)
    posteriors = pa.table(
        {
            "votes": unique_bitmasks,
            "posterior": model.posterior(vote_matrix[first_indices]),
        }
    )
    return model, broadcast(votes_df.sparkSession.createDataFrame(posteriors))


def _extract_features(
    texts: DataFrame, lexicons: Mapping[str, Sequence[str]], terms: Sequence[str]
) -> DataFrame:
    """Return each `key` with its features in `signs`: the matched terms and the names of the voters that fired."""
    fired_voters = F.filter(
        array_literal(voter_names(lexicons), "array<string>"),
        lambda _, i: getbit("votes", i) == 1,
    )
    return apply_voters(texts, lexicons, terms).select(
        "key", concat("terms", fired_voters).alias("signs")
    )


def _fit_logistic(
    examples: DataFrame, vocabulary: list[str]
) -> tuple[list[float], float]:
    """Fit a logistic regression to the soft labels in `belief` and return its weights and intercept.

    Each example is expanded into a toxic row weighted by `belief` and a clean row weighted by `1 - belief`.
    """
    n_rows, toxic_weight = examples.agg(
        count("*"), coalesce(F.sum("belief"), lit(0.0))
    ).first()
    if min(toxic_weight, n_rows - toxic_weight) < 0.5:
        return [0.0] * len(vocabulary), math.log(
            (toxic_weight + 1) / (n_rows - toxic_weight + 1)
        )
    sorted_df = examples.coalesce(
        math.ceil(n_rows / EXAMPLES_PER_TASK)
    ).sortWithinPartitions("key.text_hash")
    vectors_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "signs", "features", binary=True
    ).transform(sorted_df)
    label_and_weight = posexplode(array(1 - col("belief"), "belief")).alias(
        "label", "weight"
    )
    weighted_df = vectors_df.select("features", label_and_weight).filter("weight > 0")
    estimator = LogisticRegression(
        regParam=L2_PENALTY / n_rows,
        standardization=False,
        weightCol="weight",
        maxIter=60,
        tol=1e-5,
    )
    model = estimator.fit(weighted_df)
    return model.coefficients.toArray().tolist(), model.intercept
