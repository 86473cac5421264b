"""Train a classifier from the votes of noisy labelers, without ground-truth labels.

Implements the expectation-maximisation of Raykar et al., "Learning From Crowds" (2010). The E-step
estimates each candidate's posterior from the votes and the classifier. The M-step re-estimates
each labeler's accuracy and updates the classifier, a logistic regression on categorical features
(`traits`). Spark counts the candidates for each combination of votes and traits. Both have low
cardinality, so the fit is exact for the whole corpus and needs only that small aggregate.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, greatest, least, lit

# Prior labeler accuracy, and its strength in pseudo-observations.
_PRIOR_ACCURACY = 0.85
_PRIOR_STRENGTH = 20.0
# Labelers are assumed to be better than chance, but never perfect.
_ACCURACY_RANGE = (0.55, 0.99)
# Cap the odds from traits at about 12 to 1, so that votes can still detect very rare categories.
_MAX_TRAIT_EVIDENCE = 2.5
_L2_PENALTY = 5.0
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-6


class Classifier(NamedTuple):
    """Estimated labeler accuracies, and a weight for each value of each trait."""

    accuracies: list[float]
    trait_weights: list[list[float]]

    def probability(self, votes: Column, traits: Column) -> Column:
        """Return the probability that a candidate is positive, given its vote and trait arrays."""
        labeler_weights = _logit(np.array(self.accuracies)).tolist()
        vote_logit = sum(votes[i] * weight for i, weight in enumerate(labeler_weights))
        trait_logit = sum(
            lit(weights)[traits[i]] for i, weights in enumerate(self.trait_weights)
        )
        max_logit = lit(_MAX_TRAIT_EVIDENCE)
        return 1 / (
            1 + exp(-vote_logit - greatest(-max_logit, least(trait_logit, max_logit)))
        )


def fit_classifier(
    candidates: DataFrame, num_labelers: int, cardinalities: list[int]
) -> Classifier:
    """Fit the classifier on all candidates. Empty input yields an equally weighted vote.

    Args:
        candidates: `votes`, with 1, -1 or 0 per labeler, and `traits`, 0-based category indices.
        num_labelers: the length of `votes`.
        cardinalities: the number of possible values of each trait.
    """
    rows = sorted(candidates.groupBy("votes", "traits").count().collect())
    votes = np.array([row.votes for row in rows], float).reshape(-1, num_labelers)
    traits = np.array([row.traits for row in rows], int).reshape(-1, len(cardinalities))
    counts = np.array([row["count"] for row in rows], float)
    features = np.hstack(
        [
            np.eye(cardinality)[trait]
            for cardinality, trait in zip(cardinalities, traits.T)
        ]
    )

    accuracies = np.full(num_labelers, _PRIOR_ACCURACY)
    weights = np.zeros(sum(cardinalities))
    total_votes = counts @ abs(votes) + _PRIOR_STRENGTH
    for _ in range(_MAX_ITERATIONS):
        trait_logits = (features @ weights).clip(
            -_MAX_TRAIT_EVIDENCE, _MAX_TRAIT_EVIDENCE
        )
        posterior = _sigmoid(trait_logits + votes @ _logit(accuracies))
        correct_votes = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        previous_params = np.concatenate([accuracies, weights])
        accuracies = (
            (correct_votes + _PRIOR_STRENGTH * _PRIOR_ACCURACY) / total_votes
        ).clip(*_ACCURACY_RANGE)
        weights = _apply_newton_step(weights, features, posterior, counts)
        if (
            abs(np.concatenate([accuracies, weights]) - previous_params).max()
            < _CONVERGENCE_TOLERANCE
        ):
            break
    trait_weights = np.split(weights, np.cumsum(cardinalities[:-1]))
    return Classifier(accuracies.tolist(), [part.tolist() for part in trait_weights])


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2


def _apply_newton_step(
    weights: np.ndarray,
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Take one Newton step of ridge logistic regression on soft labels, with backtracking."""

    def loss(trial_weights: np.ndarray) -> float:
        logits = features @ trial_weights
        return (
            counts @ (np.logaddexp(0, logits) - soft_labels * logits)
            + _L2_PENALTY / 2 * trial_weights @ trial_weights
        )

    probabilities = _sigmoid(features @ weights)
    gradient = (
        features.T @ (counts * (probabilities - soft_labels)) + _L2_PENALTY * weights
    )
    hessian = features.T * (counts * probabilities * (1 - probabilities)) @ features
    step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
    while abs(step).max() >= _CONVERGENCE_TOLERANCE and loss(weights - step) > loss(
        weights
    ):
        step /= 2
    return weights - step
