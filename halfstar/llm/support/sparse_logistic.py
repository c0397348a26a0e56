"""L2-regularised logistic regression on sparse rows with any number of features.

Newton steps are solved by conjugate gradients (Newton-CG), so the Hessian is never materialised.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np

from halfstar.llm.support.arrays import lengths_to_offsets
from halfstar.llm.support.logistic import MAX_ITERATIONS, CONVERGENCE_TOLERANCE, sigmoid
from halfstar.llm.support.sparse import SparseRows


def log_odds(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return each row's log-odds. `weights` holds the intercept, then one weight per column."""
    return weights[0] + rows.times(weights[1:])


def fit(
    blocks: Sequence[SparseRows],
    n_features: int,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit weights to the rows of all `blocks` using `sample_weights`; return zeros if empty."""
    weights = np.zeros(1 + n_features)
    if not len(labels):
        return weights
    split_indices = lengths_to_offsets([len(block.lengths) for block in blocks])[1:-1]

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.concatenate([log_odds(block, weights) for block in blocks])

    def rmatvec(row_weights: np.ndarray) -> np.ndarray:
        weighted_blocks = zip(blocks, np.split(row_weights, split_indices), strict=True)
        return np.append(
            row_weights.sum(),
            sum(
                block.weighted_sum(block_weights, n_features)
                for block, block_weights in weighted_blocks
            ),
        )

    def hessian_vector_product(
        variances: np.ndarray, direction: np.ndarray
    ) -> np.ndarray:
        return rmatvec(variances * matvec(direction)) + penalty * direction

    def compute_loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, np.where(labels, -1, 1) * matvec(weights))
        return np.sum(sample_weights * log_losses) + penalty * np.sum(weights**2) / 2

    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(matvec(weights))
        neg_gradient = rmatvec(sample_weights * (labels - probs)) - penalty * weights
        step = _solve_newton_system(
            partial(hessian_vector_product, sample_weights * probs * (1 - probs)),
            neg_gradient,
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


def _solve_newton_system(
    apply_hessian: Callable[[np.ndarray], np.ndarray], neg_gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, more precisely as the gradient shrinks."""
    step = np.zeros(len(neg_gradient))
    residual = neg_gradient
    direction = neg_gradient
    squared_error = np.sum(residual**2)
    tolerance = squared_error * min(0.01, np.sqrt(squared_error))
    while squared_error > tolerance:
        hessian_product = apply_hessian(direction)
        step_size = squared_error / np.sum(direction * hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        prev_squared_error = squared_error
        squared_error = np.sum(residual**2)
        direction = residual + squared_error / prev_squared_error * direction
    return step
