"""Cumulative-link (proportional odds) regression on sparse features.

``P(grade <= k) = sigmoid(threshold[k] - x . weights)``: all grades share the weights and differ only in their
ordered thresholds.
"""

from dataclasses import dataclass

import numpy as np

MAX_STEPS = 2000
TOLERANCE = 1e-7


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one element per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one element per row of this matrix."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    features: SparseMatrix, labels: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by minimising the negative log-likelihood with an L1 penalty on the weights.

    ``labels`` must contain every integer from 0 to its maximum. Uses accelerated proximal gradient descent,
    preconditioned by the squared column norms. A step that breaks the threshold ordering has infinite loss, so the
    line search backtracks.
    """
    n_features = features.shape[1]
    counts = np.bincount(labels)
    cumulative_counts = np.cumsum(counts)[:-1]
    best_params = np.concatenate(
        [
            np.zeros(n_features),
            np.log(cumulative_counts / (len(labels) - cumulative_counts)),
        ]
    )
    if len(counts) < 2:
        return best_params[:n_features], best_params[n_features:]
    scales = np.concatenate(
        [
            np.bincount(features.columns, features.values**2, n_features) + 1,
            counts[:-1] + counts[1:],
        ]
    )
    penalties = np.where(np.arange(len(best_params)) < n_features, l1_penalty, 0)
    lookahead = best_params
    best_objective = np.inf
    momentum_steps = 0
    lipschitz = 1.0
    for _ in range(MAX_STEPS):
        loss, gradient = _loss_and_gradient(lookahead, features, labels)
        while True:
            unpenalized = lookahead - gradient / (lipschitz * scales)
            candidate = np.sign(unpenalized) * np.maximum(
                np.abs(unpenalized) - penalties / (lipschitz * scales), 0
            )
            candidate_loss, _ = _loss_and_gradient(candidate, features, labels)
            step = candidate - lookahead
            if (
                candidate_loss
                <= loss * (1 + 1e-12)
                + gradient @ step
                + lipschitz * scales @ step**2 / 2
            ):
                break
            lipschitz *= 2
        objective = candidate_loss + penalties @ np.abs(candidate)
        if objective < best_objective * (1 - TOLERANCE):
            lookahead = candidate + momentum_steps / (momentum_steps + 3) * (
                candidate - best_params
            )
            best_params = candidate
            best_objective = objective
            momentum_steps = momentum_steps + 1
            lipschitz = lipschitz * 0.9
        elif momentum_steps > 0:
            lookahead, momentum_steps = best_params, 0
        else:
            break
    return best_params[:n_features], best_params[n_features:]


def _loss_and_gradient(
    params: np.ndarray, features: SparseMatrix, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    weights, thresholds = np.split(params, [features.shape[1]])
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    gaps = np.diff(cutpoints)
    if (gaps <= 0).any():
        return np.inf, np.zeros(len(params))
    scores = features.times(weights)
    # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper)).
    upper_loss = np.logaddexp(0, scores - cutpoints[labels + 1])
    lower_loss = np.logaddexp(0, cutpoints[labels] - scores)
    counts = np.bincount(labels)
    gap_factors = -np.expm1(-gaps)
    upper_grad = -np.expm1(-upper_loss)
    lower_grad = -np.expm1(-lower_loss)
    gap_grad = counts * (1 - gap_factors) / gap_factors
    threshold_grad = (np.bincount(labels, lower_grad) + gap_grad)[1:] - (
        np.bincount(labels, upper_grad) + gap_grad
    )[:-1]
    loss = upper_loss.sum() + lower_loss.sum() - counts @ np.log(gap_factors)
    return loss, np.concatenate(
        [features.transposed_times(upper_grad - lower_grad), threshold_grad]
    )
