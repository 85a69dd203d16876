"""Train a classifier from the votes of noisy labelers, without ground-truth labels.

See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm" (1979), and Ratner
et al., "Data Programming: Creating Large Training Sets, Quickly" (NeurIPS 2016). A labeler votes 1 or -1, or abstains
with 0. Each labeler's reliability (accuracy) is estimated from how often it agrees with the others.
"""

from __future__ import annotations

import numpy as np

PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 10
MAX_RELIABILITY = 0.99
_MAX_ITERATIONS = 1000


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability that the true label is 1 for each row of votes."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximization over vote pattern counts.

    Patterns with a single vote carry no information about accuracy and are ignored. A labeler that never overlaps with
    another falls back to a weak prior. One that is worse than chance gets zero weight instead of being inverted.
    """
    counts = counts * ((patterns != 0).sum(axis=1) > 1)
    num_votes = counts @ (patterns != 0)
    reliabilities = np.full(patterns.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        p_positive = posterior(patterns, reliabilities)
        num_correct = (counts * p_positive) @ (patterns > 0) + (
            counts * (1 - p_positive)
        ) @ (patterns < 0)
        previous = reliabilities
        reliabilities = np.clip(
            (num_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (num_votes + PRIOR_VOTES),
            0.5,
            MAX_RELIABILITY,
        )
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-7):
            break
    return reliabilities


def train_logistic(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    targets: np.ndarray,
    num_features: int,
    epochs: int = 150,
    penalty: float = 0.1,
) -> np.ndarray:
    """Fit a logistic regression on soft ``targets`` using AdaGrad with an L2 ``penalty``, and return its weights.

    ``row_indices`` and ``col_indices`` are the coordinates of the ones in the sparse binary design matrix.
    """
    weights = np.zeros(num_features)
    squared_grad_sum = np.full(num_features, 1e-8)
    for _ in range(epochs):
        errors = (
            sigmoid(np.bincount(row_indices, weights[col_indices], len(targets)))
            - targets
        )
        gradient = (
            np.bincount(col_indices, errors[row_indices], num_features)
            + penalty * weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.3 * gradient / np.sqrt(squared_grad_sum)
    return weights
