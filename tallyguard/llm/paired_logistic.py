"""Logistic regression on sparse rows, with a quadratic penalty on differences between weights."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

MAX_STEPS = 1500
TOLERANCE = 1e-5
# Keeps weights finite when the training data is perfectly separable.
L2_PENALTY = 0.05


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in coordinate (COO) format, with ones at (``rows``, ``columns``)."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_lists(cls, column_indices: pa.ListArray, num_columns: int) -> Self:
        """Build a matrix from the nonzero column indices of each row."""
        rows = column_indices.value_parent_indices()
        columns = column_indices.flatten()
        return cls(
            np.array(rows, np.intp),
            np.array(columns, np.intp),
            (len(column_indices), num_columns),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return ``matrix @ vector``, where ``vector`` has one value per column."""
        return np.bincount(self.rows, vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return ``matrix.T @ vector``, where ``vector`` has one value per row."""
        return np.bincount(self.columns, vector[self.rows], self.shape[1])


def fit_paired_logistic(
    sparse: SparseBinaryMatrix, dense: np.ndarray, labels: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse feature weights w and dense feature weights v that minimise

        sum(log loss) + num_examples * |pairs @ w|^2 / 2 + L2_PENALTY * |w, v|^2 / 2

    Uses accelerated gradient descent, with each weight's step size set by a bound on its curvature.
    """
    num_sparse = sparse.shape[1]
    paired_indices = np.flatnonzero(pairs.any(axis=0))
    penalty_matrix = len(labels) * pairs[:, paired_indices].T @ pairs[:, paired_indices]

    def compute_logits(weights: np.ndarray, dense_features: np.ndarray) -> np.ndarray:
        return (
            sparse.times(weights[:num_sparse]) + dense_features @ weights[num_sparse:]
        )

    def multiply_transposed(
        row_values: np.ndarray, dense_features: np.ndarray
    ) -> np.ndarray:
        return np.concatenate(
            (sparse.transposed_times(row_values), row_values @ dense_features)
        )

    ones = np.ones(num_sparse + dense.shape[1])
    curvature = (
        multiply_transposed(compute_logits(ones, abs(dense)), abs(dense)) / 4
        + L2_PENALTY
    )
    curvature[paired_indices] += abs(penalty_matrix).sum(axis=1)

    weights, lookahead, momentum = 0 * ones, 0 * ones, 1.0
    for _ in range(MAX_STEPS):
        residuals = (1 + np.tanh(compute_logits(lookahead, dense) / 2)) / 2 - labels
        gradient = multiply_transposed(residuals, dense) + L2_PENALTY * lookahead
        gradient[paired_indices] += penalty_matrix @ lookahead[paired_indices]
        new_weights = lookahead - gradient / curvature
        step, weights = new_weights - weights, new_weights
        if abs(step).max() < TOLERANCE:
            break
        momentum, prev_momentum = (1 + math.sqrt(1 + 4 * momentum**2)) / 2, momentum
        lookahead = weights + (prev_momentum - 1) / momentum * step
    return weights[:num_sparse], weights[num_sparse:]
