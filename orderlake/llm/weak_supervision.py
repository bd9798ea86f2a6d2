"""Weak supervision: train on the votes of noisy labelers when ground truth is scarce or absent.

Both steps operate on distinct patterns and their counts, so they cover a whole corpus at a fixed
cost. The label model follows Dawid and Skene (1979), with one reliability parameter per labeler.
"""

from __future__ import annotations

import numpy as np

from orderlake.llm.arrays import sigmoid

# Prior pseudo-counts for each labeler: 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_MAX_STEPS = 1000
_TOLERANCE = 1e-7
_WEIGHT_PENALTY = 0.1


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, is_known_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler reliabilities and per-row soft labels by expectation-maximisation.

    ``votes`` has one column per labeler: 1 for positive, -1 for negative, 0 to abstain. ``counts``
    holds each row's frequency. Rows flagged in ``is_known_positive`` get probability 1, and any
    other row without a positive vote gets 0.
    """
    pos_votes = (votes > 0) * counts[:, None]
    neg_votes = (votes < 0) * counts[:, None]
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_STEPS):
        soft_labels = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        soft_labels[is_known_positive] = 1
        expected_correct = soft_labels @ pos_votes + (1 - soft_labels) @ neg_votes
        previous = reliabilities
        reliabilities = (expected_correct + _PRIOR_RIGHT) / (
            (pos_votes + neg_votes).sum(axis=0) + _PRIOR_VOTES
        )
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities, np.where(
        is_known_positive | (votes > 0).any(axis=1), soft_labels, 0
    )


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft labels using Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    penalty = _WEIGHT_PENALTY * np.eye(len(weights))
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (soft_labels - predicted)) - penalty @ weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted)) @ features + penalty
        )
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max(initial=0)
        # A full step can overshoot when the classes are nearly separable.
        weights += step / max(step_norm, 1)
        if step_norm < _TOLERANCE:
            break
    return weights
