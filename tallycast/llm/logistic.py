"""Logistic regression on binary term-presence features, fitted on a bounded sample in a single task."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallycast.llm.arrays import offsets_to_row_indices

LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class FeatureBatch:
    """Term hashes, their per-text offsets (`bounds`), and a dense feature matrix (`numbers`) with a row per text."""

    terms: np.ndarray
    bounds: np.ndarray
    numbers: np.ndarray

    def matches(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, vocabulary index) pairs of in-vocabulary terms, as two arrays."""
        term_indices = pd.Index(vocabulary).get_indexer(self.terms)
        in_vocab = term_indices >= 0
        radix = max(len(vocabulary), 1)
        return np.divmod(
            np.unique(
                offsets_to_row_indices(self.bounds)[in_vocab] * radix
                + term_indices[in_vocab]
            ),
            radix,
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _compute_margins(
    weights: np.ndarray,
    rows: np.ndarray,
    term_indices: np.ndarray,
    dense_features: np.ndarray,
) -> np.ndarray:
    """Compute each row's logit. `weights` holds term weights, then dense feature weights, then the intercept."""
    term_margins = np.bincount(
        rows, weights[term_indices], minlength=len(dense_features)
    )
    return (
        term_margins
        + dense_features @ weights[-1 - dense_features.shape[1] : -1]
        + weights[-1]
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iter: int,
) -> np.ndarray:
    """Minimise `objective` with L-BFGS, starting from zero and using a step-halving backtracking line search."""
    x = np.zeros(n_params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    for _ in range(max_iter):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            step = (
                step
                + (alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
            )
        while (trial := objective(x + step))[0] > loss:
            step = step / 2
        if step @ (trial[1] - gradient) <= 0:
            break
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x


@dataclass(frozen=True)
class LogisticModel:
    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: FeatureBatch,
        labels: np.ndarray,
        vocabulary: np.ndarray,
        l2_penalty: float,
        max_iter: int,
    ) -> LogisticModel:
        """Minimise mean log loss plus `l2_penalty` / 2 times the sum of squared weights, excluding the intercept."""
        rows, term_indices = features.matches(vocabulary)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            margins = _compute_margins(weights, rows, term_indices, features.numbers)
            errors = (_sigmoid(margins) - labels) / len(labels)
            term_gradient = np.bincount(
                term_indices, errors[rows], minlength=len(vocabulary)
            )
            gradient = np.append(
                np.append(term_gradient, errors @ features.numbers)
                + l2_penalty * weights[:-1],
                errors.sum(),
            )
            log_loss = np.mean(np.logaddexp(0, margins) - labels * margins)
            return log_loss + l2_penalty / 2 * weights[:-1] @ weights[:-1], gradient

        return cls(
            vocabulary,
            _minimise_lbfgs(
                objective, len(vocabulary) + features.numbers.shape[1] + 1, max_iter
            ),
        )

    @classmethod
    def never(cls, n_dense_features: int) -> LogisticModel:
        """Return a constant model that always predicts probability 0."""
        return cls(
            np.empty(0, np.int64), np.append(np.zeros(n_dense_features), -np.inf)
        )

    def probabilities(self, features: FeatureBatch) -> np.ndarray:
        return _sigmoid(
            _compute_margins(
                self.weights, *features.matches(self.vocabulary), features.numbers
            )
        )
