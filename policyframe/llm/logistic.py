"""Sparse logistic regression with a quadratic penalty, for a sample that fits in memory."""

from dataclasses import dataclass

import numpy as np

# Initial value and prior mean of the bias. It is negative because positive examples are rare.
PRIOR_LOGIT = -2.0

_RIDGE = 0.02
_MAX_STEP_SIZE = 1.0
_PASSES = 100
_NEW_FEATURES_PER_PASS = 32


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> "SparseMatrix":
        """Build a matrix from entries in any order."""
        order = np.lexsort((rows, columns))
        return cls(rows[order], columns[order].astype(np.int64), values[order])

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of one column."""
        entries = slice(*np.searchsorted(self.columns, [index, index + 1]))
        return self.rows[entries], self.values[entries]

    def column_products(self, vector: np.ndarray, width: int) -> np.ndarray:
        """Return the dot product of ``vector`` with each of the ``width`` columns."""
        return np.bincount(self.columns, self.values * vector[self.rows], width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    penalty: SparseMatrix,
    width: int,
    lasso: float,
) -> tuple[np.ndarray, float]:
    """Fit weights ``w`` and a bias to reduce the total log loss plus ``w' penalty w / 2 + lasso * |w|``.

    Runs a fixed number of coordinate descent passes with clipped Newton steps. Each pass activates only the inactive
    features with the largest gradients, so a term that explains many examples is selected before co-occurring terms.
    """
    weights, bias = np.zeros(width), PRIOR_LOGIT
    logits = np.full(len(labels), bias)
    for _ in range(_PASSES):
        probs = sigmoid(logits)
        grad = (probs - labels).sum() + _RIDGE * (bias - PRIOR_LOGIT)
        step = np.clip(
            -grad / (probs @ (1 - probs) + _RIDGE), -_MAX_STEP_SIZE, _MAX_STEP_SIZE
        )
        bias, logits = bias + step, logits + step

        grads = features.column_products(
            sigmoid(logits) - labels, width
        ) + penalty.column_products(weights, width)
        candidates = np.flatnonzero((weights == 0) & (np.abs(grads) > lasso))
        new_features = candidates[
            np.argsort(-np.abs(grads[candidates]), kind="stable")[
                :_NEW_FEATURES_PER_PASS
            ]
        ]
        for feature in (*np.flatnonzero(weights), *new_features):
            (examples, values), (neighbors, penalties) = features.column(
                feature
            ), penalty.column(feature)
            probs = sigmoid(logits[examples])
            grad = (
                values @ (probs - labels[examples])
                + penalties @ weights[neighbors]
                + _RIDGE * weights[feature]
            )
            curvature = (
                values**2 @ (probs * (1 - probs))
                + penalties[neighbors == feature].sum()
                + _RIDGE
            )
            target = weights[feature] - grad / curvature
            soft_thresholded = np.sign(target) * max(
                abs(target) - lasso / curvature, 0.0
            )
            step = min(
                max(soft_thresholded - weights[feature], -_MAX_STEP_SIZE),
                _MAX_STEP_SIZE,
            )
            weights[feature] += step
            logits[examples] += step * values
    return weights, float(bias)
