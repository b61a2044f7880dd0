"""A second-order factorization machine for binary classification (Rendle, "Factorization machines", 2010).

Each feature has a linear weight and a short vector of latent factors, and two features interact through the dot product
of their vectors. The sum over all pairs equals half of (the square of the sum minus the sum of the squares), so the
cost per row is linear in its number of non-zero features.
"""

from dataclasses import dataclass

import numpy as np

from barlake.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)

# AdaGrad learning rates. Factors use a lower rate so that interactions only fit what the linear terms cannot.
BIAS_STEP = 1.0
WEIGHT_STEP = 8.0
FACTOR_STEP = 0.2
# Initial sum of squared gradients for each parameter. Keeps a rare feature's first update small.
INITIAL_ACCUMULATOR = 1.0
# L2 penalties on a feature's parameters, applied once per row that contains the feature.
WEIGHT_PENALTY, FACTOR_PENALTY = 1e-5, 1e-3
BATCH_ROWS = 32
EPOCHS = 4
MIN_STEPS = 300


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in CSR format: feature indices, values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, parts: list["SparseRows"]) -> "SparseRows":
        empty = cls(
            np.zeros(0, np.int32), np.zeros(0, np.float32), np.zeros(1, np.int64)
        )
        columns = zip(
            *(
                (part.features, part.values, np.diff(part.offsets))
                for part in (empty, *parts)
            )
        )
        features, values, counts = map(np.concatenate, columns)
        return cls(features, values, counts_to_offsets(counts))

    def take(self, row_idx: np.ndarray) -> "SparseRows":
        counts = self.offsets[row_idx + 1] - self.offsets[row_idx]
        entry_idx = concat_ranges(self.offsets[row_idx], counts)
        return SparseRows(
            self.features[entry_idx], self.values[entry_idx], counts_to_offsets(counts)
        )


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, num_features: int, rank: int
    ) -> "FactorizationMachine":
        """Minimize the L2-regularized log loss with seeded mini-batch AdaGrad. With no rows, the model predicts 0.5.

        Each step updates only the features in its batch. Parameters of unseen features stay at 0.
        """
        rng = np.random.default_rng(0)
        seen = np.zeros(num_features, bool)
        seen[rows.features] = True
        model = cls(
            np.zeros(1),
            np.zeros(num_features),
            np.zeros((num_features, rank), np.float32),
        )
        model.factors[seen] = rng.normal(0, 0.01, (seen.sum(), rank))
        accumulators = [
            np.full_like(param, INITIAL_ACCUMULATOR) for param in vars(model).values()
        ]
        for _ in range(
            max(MIN_STEPS, EPOCHS * len(labels) // BATCH_ROWS) if len(labels) else 0
        ):
            batch = rng.integers(len(labels), size=BATCH_ROWS)
            active_features, *grads = model.gradients(rows.take(batch), labels[batch])
            updates = (
                (slice(None), BIAS_STEP),
                (active_features, WEIGHT_STEP),
                (active_features, FACTOR_STEP),
            )
            for param, accumulator, grad, (idx, learning_rate) in zip(
                vars(model).values(), accumulators, grads, updates
            ):
                accumulator[idx] = sum_squares = accumulator[idx] + grad**2
                param[idx] -= learning_rate * grad / np.sqrt(sum_squares)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the active features and the regularized loss gradients for the bias and their weights and factors."""
        probabilities, terms, sums = self._forward(rows)
        errors = probabilities - labels
        row_idx = parent_indices(np.diff(rows.offsets))
        active_features, inverse, row_counts = np.unique(
            rows.features, return_inverse=True, return_counts=True
        )
        weighted_errors = errors[row_idx] * rows.values
        factor_grads = [
            np.bincount(inverse, grads)
            for grads in (sums[row_idx] - terms).T * weighted_errors
        ]
        return (
            active_features,
            errors.sum(keepdims=True),
            np.bincount(inverse, weighted_errors)
            + WEIGHT_PENALTY * row_counts * self.weights[active_features],
            np.column_stack(factor_grads)
            + FACTOR_PENALTY * row_counts[:, None] * self.factors[active_features],
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = reduce_lists(np.add, terms, rows.offsets)
        unary_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->i", terms, terms) / 2
        )
        logits = (
            self.bias
            + reduce_lists(np.add, unary_terms, rows.offsets)
            + np.einsum("ij,ij->i", sums, sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, sums
