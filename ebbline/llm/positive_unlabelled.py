"""A linear classifier trained by positive-unlabelled (PU) learning, with no labelled negatives.

With the class prior ``p`` and the sigmoid loss, the risk is ``p * FNR(P) + max(0, FPR(U) - p * FPR(P))``, where
``FNR`` and ``FPR`` are the mean losses when a set is treated as positive and as negative, respectively. The second
term estimates the false positive risk on the negatives by subtracting the positives' contribution from the
unlabelled examples. Clamping it at zero prevents overfitting to the labelled positives (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The intercept is fixed: it sets the scale of the weights, and an example with no active features scores under 1%.
INTERCEPT = -5.0
INITIAL_WEIGHT = 10.0
LEARNING_RATE = 0.3
MOMENTUM = 0.9
REGULARISATION_STRENGTH = 1e-6


class SparseRows(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format with ``n_rows`` examples."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score of the examples and its gradient with respect to the weights."""
        scores = score_from_margin(
            np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)
        )
        margin_grads = scores * (1 - scores) / self.n_rows
        return scores.mean(), np.bincount(
            self.columns, self.values * margin_grads[self.rows], len(weights)
        )


def score_from_margin(margin: np.ndarray) -> np.ndarray:
    """Convert a weighted sum of features to a sigmoid score between 0 and 1."""
    return 1 / (1 + np.exp(-INTERCEPT - margin))


def non_negative_risk(
    weights: np.ndarray, positives: SparseRows, unlabelled: SparseRows, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk estimate and its gradient."""
    positive_score, positive_grad = positives.mean_score(weights)
    unlabelled_score, unlabelled_grad = unlabelled.mean_score(weights)
    positive_risk = prior * (1 - positive_score)
    negative_risk = unlabelled_score - prior * positive_score
    if negative_risk < 0:
        return positive_risk, -prior * positive_grad
    return positive_risk + negative_risk, unlabelled_grad - 2 * prior * positive_grad


def fit_weights(
    positives: SparseRows,
    unlabelled: SparseRows,
    prior: float,
    trust: np.ndarray,
    steps: int = 400,
) -> np.ndarray:
    """Minimise the risk over non-negative weights, using Adam with linear learning rate decay.

    ``trust`` is a per-feature confidence from 0 to 1. A low-confidence feature gets a smaller initial weight, smaller
    updates and stronger regularisation towards its initial weight, so the model favours well-supported features.
    """
    weights = initial_weights = INITIAL_WEIGHT * trust
    first_moment = np.zeros(len(trust))
    second_moment = np.zeros(len(trust))
    for step in range(steps):
        gradient = (
            non_negative_risk(weights, positives, unlabelled, prior)[1]
            + REGULARISATION_STRENGTH * (weights - initial_weights) / trust**2
        )
        first_moment = MOMENTUM * first_moment + (1 - MOMENTUM) * gradient
        second_moment = MOMENTUM * second_moment + (1 - MOMENTUM) * gradient**2
        update = (
            LEARNING_RATE
            * (1 - step / steps)
            * trust
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        weights = np.maximum(weights - update, 0)
    return weights
