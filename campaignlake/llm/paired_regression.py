"""Sparse logistic regression with a penalty on score differences between paired inputs, fitted on a bounded sample."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MAX_SWEEPS = 200
_NEW_FEATURES_PER_SWEEP = 50
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Penalties:
    """Regularisation added to the summed log loss: ``sparsity`` (L1) scales the sum of the weights, ``shrinkage`` (L2)
    half the sum of their squares, and ``pairing``, per example, half the mean squared logit difference of the pairs.
    """

    sparsity: float = 0.1
    shrinkage: float = 0.02
    pairing: float = 10.0


class Entries:
    """A sparse matrix, stored by column."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ):
        order = np.argsort(columns, kind="stable")
        self.rows = rows[order]
        self.columns = columns[order]
        self.values = values[order]
        self.width = width
        self.bounds = np.searchsorted(self.columns, np.arange(width + 1))

    @classmethod
    def of_lists(
        cls, columns: pa.ListArray, values: pa.ListArray, width: int
    ) -> "Entries":
        """Build a matrix from per-row lists of column indices and values."""
        rows = columns.value_parent_indices()
        return cls(
            rows.to_numpy(),
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
            width,
        )

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[index], self.bounds[index + 1])
        return self.rows[span], self.values[span]

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )


def fit_paired_regression(
    sparse: Entries,
    dense: np.ndarray,
    labels: np.ndarray,
    pair_diffs: Sequence[tuple],
    penalties: Penalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights for the ``sparse`` features and unconstrained weights for the ``dense`` columns.

    ``pair_diffs`` describes the pairs as (features removed, features added, pair count). Class weights
    are balanced. Uses active-set coordinate descent, where each sweep adds the inactive features
    with the steepest descent.
    """
    pair_matrix, pair_weights = _build_pair_matrix(pair_diffs, sparse.width)
    pair_weights *= penalties.pairing * len(labels)
    sample_weights = (len(labels) / 2 / np.bincount(labels))[labels]
    weights = np.zeros(sparse.width)
    dense_weights = np.zeros(dense.shape[1])
    logits, logit_diffs = np.zeros(len(labels)), np.zeros(len(pair_diffs))

    def loss_derivatives(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        probs = 0.5 + 0.5 * np.tanh(logits[rows] / 2)
        return sample_weights[rows] * (probs - labels[rows]), sample_weights[
            rows
        ] * probs * (1 - probs)

    for _ in range(_MAX_SWEEPS):
        grad, hess = loss_derivatives(slice(None))
        dense_hessian = dense.T * hess @ dense + penalties.shrinkage * np.eye(
            len(dense_weights)
        )
        dense_step = -np.linalg.solve(
            dense_hessian, dense.T @ grad + penalties.shrinkage * dense_weights
        )
        dense_step /= max(1.0, np.abs(dense_step).max())
        dense_weights += dense_step
        logits += dense @ dense_step

        neg_grad = -sparse.column_sums(
            loss_derivatives(slice(None))[0]
        ) - pair_matrix.column_sums(pair_weights * logit_diffs)
        candidates = np.flatnonzero((weights == 0) & (neg_grad > penalties.sparsity))
        new_features = candidates[
            np.argsort(-neg_grad[candidates], kind="stable")[:_NEW_FEATURES_PER_SWEEP]
        ]
        prev_weights = weights.copy()
        for feature in (*np.flatnonzero(weights), *new_features):
            (rows, values), (pairs, signs) = sparse.column(feature), pair_matrix.column(
                feature
            )
            grad, hess = loss_derivatives(rows)
            feature_grad = (
                grad @ values + (pair_weights[pairs] * signs) @ logit_diffs[pairs]
            )
            feature_grad += penalties.sparsity + penalties.shrinkage * weights[feature]
            step = -feature_grad / (
                hess @ values**2 + pair_weights[pairs].sum() + penalties.shrinkage
            )
            step = max(-weights[feature], -1.0, min(step, 1.0))
            weights[feature] += step
            logits[rows] += step * values
            logit_diffs[pairs] += step * signs
        if (
            max(np.abs(weights - prev_weights).max(initial=0), np.abs(dense_step).max())
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return weights, dense_weights


def _build_pair_matrix(
    pair_diffs: Sequence[tuple], width: int
) -> tuple[Entries, np.ndarray]:
    """Return a feature-difference matrix with one row per ``pair_diffs`` entry, and each row's fraction of all pairs."""
    entries = [
        (row, feature, sign)
        for row, (removed, added, _) in enumerate(pair_diffs)
        for features, sign in ((removed, 1), (added, -1))
        for feature in features
    ]
    pair_counts = np.array([count for _, _, count in pair_diffs], float)
    return Entries(
        *np.array(entries, np.int64).reshape(-1, 3).T, width
    ), pair_counts / max(pair_counts.sum(), 1)
