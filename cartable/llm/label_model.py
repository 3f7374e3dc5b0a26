"""A generative label model that combines votes from noisy labelling functions into probabilities of a latent label."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pseudocount added to every contingency table cell, so that no vote has zero probability.
SMOOTHING = 0.05
# Weight of a labelled row relative to an unlabelled one (after Nigam et al., 2000). A tree only approximates the
# labelling functions, so unlabelled rows alone would bias the latent label towards whatever it explains best.
LABELLED_WEIGHT = 100
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured model of labelling functions (LFs), each of which either fires or abstains.

    Given the label, each LF depends on at most one other, its parent. The parents form the tree of strongest
    dependencies (Chow and Liu, 1968), so redundant LFs do not count as independent evidence. `joint[label, a, b, i, j]`
    is the probability, given the label, that LF i outputs a and LF j outputs b. The root is its own parent.
    """

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        guess: np.ndarray,
        trust: float = 0.0,
    ) -> LabelModel:
        """Fit by expectation-maximisation on patterns of `votes` weighted by `counts`, with `guess` as initial labels.

        `labels` holds each pattern's known label, or NaN. Known labels stay fixed and anchor the meaning of the latent
        label. `trust` is the weight of `guess` in every update, which makes the guess an anchor too; set it when few
        LFs ever fire.
        """
        soft_labels = np.where(np.isnan(labels), guess, labels)
        counts = np.where(np.isnan(labels), counts, counts * LABELLED_WEIGHT)
        for _ in range(MAX_ITERATIONS):
            model = cls._from_beliefs(votes, counts, soft_labels)
            expected = trust * guess + (1 - trust) * model.posterior(votes)
            previous = soft_labels
            soft_labels = np.where(np.isnan(labels), expected, labels)
            if np.abs(soft_labels - previous).max(initial=0.0) < 1e-5:
                break
        return model

    @classmethod
    def _from_beliefs(
        cls, votes: np.ndarray, counts: np.ndarray, soft_labels: np.ndarray
    ) -> LabelModel:
        outcomes = (1.0 - votes, 1.0 * votes)
        weights = (counts * (1 - soft_labels), counts * soft_labels)
        joint_counts = (
            np.array(
                [
                    [[(a.T * weight) @ b for b in outcomes] for a in outcomes]
                    for weight in weights
                ]
            )
            + SMOOTHING
        )
        joint = joint_counts / joint_counts.sum(axis=(1, 2), keepdims=True)
        prior = (weights[1].sum() + 1) / (counts.sum() + 2)
        marginal_product = joint.sum(axis=2, keepdims=True) * joint.sum(
            axis=1, keepdims=True
        )
        mutual_info = np.tensordot(
            [1 - prior, prior],
            (joint * np.log(joint / marginal_product)).sum(axis=(1, 2)),
            1,
        )
        return cls(prior, joint, _maximum_spanning_tree(mutual_info))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        lf_ids = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents]
        conditional = (self.joint / self.joint.sum(axis=1, keepdims=True))[
            :, votes, parent_votes, lf_ids, self.parents
        ]
        marginal = self.joint.sum(axis=2)[:, votes, lf_ids, lf_ids]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(lf_ids == self.parents, marginal, conditional)
        ).sum(axis=2)
        return self.prior / (
            self.prior + (1 - self.prior) * np.exp(log_likelihood_0 - log_likelihood_1)
        )

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of label 1 when it fires."""
        false_positives, true_positives = self._firing_rates * [
            [1 - self.prior],
            [self.prior],
        ]
        return true_positives / (true_positives + false_positives)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs after controlling for the label."""
        rates = self._firing_rates
        covariance = self.joint[:, 1, 1] - rates[:, :, None] * rates[:, None, :]
        pooled_covariance = np.tensordot([1 - self.prior, self.prior], covariance, 1)
        std_devs = np.sqrt([1 - self.prior, self.prior] @ (rates * (1 - rates)))
        return pooled_covariance / np.outer(std_devs, std_devs)

    @property
    def _firing_rates(self) -> np.ndarray:
        return self.joint[:, 1].sum(axis=1).diagonal(axis1=1, axis2=2)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), int)
    unvisited = list(range(1, len(weights)))
    while unvisited:
        next_node = max(unvisited, key=lambda node: weights[node, parents[node]])
        unvisited.remove(next_node)
        for node in unvisited:
            if weights[node, next_node] > weights[node, parents[node]]:
                parents[node] = next_node
    return parents
