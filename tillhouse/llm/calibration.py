"""Probability calibration of scores using Platt scaling (Platt, 1999)."""

from typing import NamedTuple

import numpy as np


class Sigmoid(NamedTuple):
    """A logistic function that maps scores to probabilities."""

    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each score, from 0 to 1."""
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))


def fit_sigmoid(
    scores: np.ndarray, positive_counts: np.ndarray, negative_counts: np.ndarray
) -> Sigmoid:
    """Fit a sigmoid to the positive and negative counts per score, using balanced class weights.

    Label smoothing keeps the slope finite for separable classes. Falls back to the standard logistic function if a
    class is missing or the fitted slope is not positive.
    """
    n_positive = positive_counts.sum()
    n_negative = negative_counts.sum()
    if not n_positive or not n_negative:
        return Sigmoid()
    smoothing = 1 / (min(n_positive, n_negative) + 2)
    weights = positive_counts / n_positive + negative_counts / n_negative
    weighted_targets = (
        positive_counts / n_positive * (1 - smoothing)
        + negative_counts / n_negative * smoothing
    )
    features = np.stack([scores, np.ones(len(scores))], axis=1)

    def log_loss(params: np.ndarray) -> float:
        return weights @ np.logaddexp(0, features @ params) - weighted_targets @ (
            features @ params
        )

    params = np.zeros(2)
    for _ in range(50):
        probabilities = Sigmoid(*params).probability(scores)
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, features.T @ (weighted_targets - weights * probabilities)
        )
        params = min(
            (params + newton_step / 2**halvings for halvings in range(8)), key=log_loss
        )
        if np.abs(newton_step).max() < 1e-9:
            break
    return Sigmoid(*params.tolist()) if params[0] > 1e-6 else Sigmoid()
