"""L2-regularised logistic regression by Newton's method, using statistics summable across tasks."""

import numpy as np

from halfstar.llm.support.arrays import batch_slices

MAX_ITERATIONS = 100
# Trust region: the quadratic approximation is not trusted beyond this change in any row's log-odds.
MAX_LOG_ODDS_CHANGE = 4.0
CONVERGENCE_TOLERANCE = 1e-4
_ROW_BATCH_SIZE = 4096


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def with_intercept(*columns: np.ndarray) -> np.ndarray:
    """Build a feature matrix from a column of ones followed by the given columns or matrices."""
    return np.column_stack([np.ones(len(columns[0])), *columns])


def evidence(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Stack the log-likelihood's negative Hessian and gradient (last row); additive over rows."""
    stats = np.zeros((len(weights) + 1, len(weights)))
    for batch in batch_slices(len(labels), _ROW_BATCH_SIZE):
        batch_features = features[batch].astype(np.float64)
        probs = sigmoid(batch_features @ weights)
        stats[:-1] += (batch_features.T * (probs * (1 - probs))) @ batch_features
        stats[-1] += (labels[batch] - probs) @ batch_features
    return stats


def newton_step(
    penalised_weights: np.ndarray, stats: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weight update, given the weights' penalised part and summed `evidence` stats."""
    hessian = stats[:-1] + penalty * np.eye(len(penalised_weights))
    return np.linalg.solve(hessian, stats[-1] - penalty * penalised_weights)


def clip_step(step: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Scale a step down to cap each row's log-odds change, for when line search is not possible."""
    return (
        step
        * MAX_LOG_ODDS_CHANGE
        / np.abs(features @ step).max(initial=MAX_LOG_ODDS_CHANGE)
    )


def fit(
    features: np.ndarray, labels: np.ndarray, penalty: float, prior=0.0
) -> np.ndarray:
    """Fit weights to an in-memory sample, regularised towards `prior` and equal to it if empty."""

    def compute_loss(weights: np.ndarray) -> float:
        total = penalty * np.sum((weights - prior) ** 2) / 2
        for batch in batch_slices(len(labels), _ROW_BATCH_SIZE):
            log_odds = features[batch] @ weights
            total += np.logaddexp(0, np.where(labels[batch], -log_odds, log_odds)).sum()
        return total

    weights = np.zeros(features.shape[1]) + prior
    for _ in range(MAX_ITERATIONS):
        step = newton_step(
            weights - prior, evidence(features, labels, weights), penalty
        )
        current_loss = compute_loss(weights)
        while (
            np.abs(step).max() >= CONVERGENCE_TOLERANCE
            and compute_loss(weights + step) >= current_loss
        ):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return weights
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_ITERATIONS} steps"
    )
