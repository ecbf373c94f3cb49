"""Cumulative-link ordinal regression: one weight vector and ordered thresholds (McCullagh, 1980).

The probability of a given grade or higher is the sigmoid of the score minus that grade's threshold.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 6
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(
            self.rows, weights.take(self.columns) * self.values, self.height
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A model over the observed ``grades`` (ascending), with a threshold between adjacent grades."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        blocks: Sequence[SparseRows],
        ratings: np.ndarray,
        width: int,
        penalty: float,
    ) -> OrdinalModel:
        """Maximise the log-likelihood of ``ratings`` minus the L2 term ``penalty / 2 * ||w||^2``."""
        grades, levels, counts = np.unique(
            ratings, return_inverse=True, return_counts=True
        )
        if len(grades) < 2:
            return cls(grades, np.zeros(0), np.zeros(width, np.float32))
        levels_by_block = np.split(
            levels, np.cumsum([block.height for block in blocks])[:-1]
        )

        def to_thresholds(spacing: np.ndarray) -> np.ndarray:
            """Build thresholds from the first threshold and log gaps, which keeps them ordered."""
            return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))

        def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, spacing = params[:width], params[width:]
            loss = penalty / 2 * weights @ weights
            weight_grad = penalty * weights
            threshold_grad = np.zeros(len(spacing))
            for block, block_levels in zip(blocks, levels_by_block):
                block_loss, score_grad, block_threshold_grad = _loss_and_gradients(
                    block.dot(weights), block_levels, to_thresholds(spacing)
                )
                np.add.at(
                    weight_grad,
                    block.columns,
                    score_grad.take(block.rows) * block.values,
                )
                loss = loss + block_loss
                threshold_grad = threshold_grad + block_threshold_grad
            spacing_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
                1, np.exp(spacing[1:])
            )
            return loss, np.concatenate([weight_grad, spacing_grad])

        cumulative_counts = np.cumsum(counts)[:-1]
        log_odds = np.log(cumulative_counts / (len(ratings) - cumulative_counts))
        initial_params = np.concatenate(
            [np.zeros(width), log_odds[:1], np.log(np.diff(log_odds))]
        )
        solution = _minimise_lbfgs(loss_and_grad, initial_params)
        return cls(
            grades, to_thresholds(solution[width:]), solution[:width].astype(np.float32)
        )

    def reach_chances(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade >= g)`` for each row and each ``g`` in ``grades``."""
        thresholds = np.append(-np.inf, self.thresholds)[: len(self.grades)]
        return sigmoid(features.dot(self.weights)[:, None] - thresholds)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _loss_and_gradients(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[levels]
    upper = cutpoints[levels + 1]
    # The probability between two cutpoints factors into three terms with numerically stable logs.
    gap_term = -np.expm1(np.minimum(lower - upper, -1e-12))
    loss = (
        np.logaddexp(0, lower - scores)
        + np.logaddexp(0, scores - upper)
        - np.log(gap_term)
    )
    p_below = sigmoid(lower - scores)
    p_above = sigmoid(scores - upper)
    gap_grad = 1 / gap_term - 1
    cutpoint_grad = np.bincount(levels, p_below + gap_grad, len(cutpoints))
    cutpoint_grad -= np.bincount(levels + 1, p_above + gap_grad, len(cutpoints))
    return loss.sum(), p_above - p_below, cutpoint_grad[1:-1]


def _minimise_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a loss using limited-memory BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        new_loss, new_grad = loss_and_grad(params + step)
        while not new_loss <= loss + 1e-4 * step @ grad:
            step /= 2
            new_loss, new_grad = loss_and_grad(params + step)
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        grad = new_grad
        if improvement <= _TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(
    grad: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1.0)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
