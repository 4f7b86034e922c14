"""A factorisation machine for binary classification on sparse features (Rendle, ICDM 2010)."""

import math
from typing import NamedTuple

import numpy as np

from tabulark.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)

BATCH_ROWS = 64
MIN_STEPS = 300
LEARNING_RATE = 0.2
RIDGE = 1e-4


class SparseRows(NamedTuple):
    """A feature matrix in compressed sparse row (CSR) format. Feature indices are unique within each row."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.indices[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )


class FactorisationMachine(NamedTuple):
    """A linear weight and a latent factor vector per feature. Pairwise interactions are dot products of the vectors."""

    weights: np.ndarray
    factors: np.ndarray

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and the sum of its factor vectors, weighted by feature value.

        The pairwise interaction term equals (square of the sum - sum of the squares) / 2, so the cost per row is
        linear rather than quadratic in its number of features.
        """
        scaled_factors = self.factors.take(rows.indices, axis=0) * rows.values[:, None]
        factor_sums = row_sums(scaled_factors, rows.offsets).astype(np.float64)
        feature_terms = (
            self.weights.take(rows.indices) * rows.values
            - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
        )
        return (
            row_sums(feature_terms, rows.offsets, np.float64)
            + (factor_sums**2).sum(axis=1) / 2,
            factor_sums,
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.forward(rows)[0])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int,
    epochs: int,
    seed: int,
) -> FactorisationMachine:
    """Minimise the log loss with mini-batch AdaGrad. With no training rows, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    # Column 0 holds the weights and the remaining columns hold the factors. Unseen features stay at zero.
    parameters = np.zeros((n_features, 1 + rank), np.float32)
    seen_features = np.flatnonzero(np.bincount(rows.indices))
    parameters[seen_features, 1:] = rng.normal(0, 0.01, (len(seen_features), rank))
    squared_gradients = np.full(parameters.shape, 0.01, np.float32)
    n_batches = math.ceil(len(labels) / BATCH_ROWS)
    for _ in range(max(epochs, math.ceil(MIN_STEPS / n_batches)) if n_batches else 0):
        for row_indices in np.array_split(rng.permutation(len(labels)), n_batches):
            batch = rows.take(row_indices)
            active_features, local_indices = np.unique(
                batch.indices, return_inverse=True
            )
            active_params = parameters[active_features]
            gradient = (
                _gradient(
                    active_params,
                    batch._replace(indices=local_indices),
                    labels[row_indices],
                )
                + RIDGE * active_params
            )
            squared_gradients[active_features] += gradient**2
            parameters[active_features] = (
                active_params
                - LEARNING_RATE * gradient / np.sqrt(squared_gradients[active_features])
            )
    return FactorisationMachine(parameters[:, 0].copy(), parameters[:, 1:].copy())


def _gradient(
    parameters: np.ndarray, batch: SparseRows, labels: np.ndarray
) -> np.ndarray:
    log_odds, factor_sums = FactorisationMachine(
        parameters[:, 0], parameters[:, 1:]
    ).forward(batch)
    row_indices = offsets_to_row_indices(batch.offsets)
    weighted_errors = (
        (_sigmoid(log_odds) - labels)[row_indices] * batch.values / len(labels)
    )
    terms = (
        weighted_errors,
        *(weighted_errors * sums[row_indices] for sums in factor_sums.T),
    )
    gradient = np.column_stack([np.bincount(batch.indices, term) for term in terms])
    gradient[:, 1:] -= (
        np.bincount(batch.indices, weighted_errors * batch.values)[:, None]
        * parameters[:, 1:]
    )
    return gradient
