"""A second-order factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wardlens.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
)


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` is the slice ``borders[i]:borders[i + 1]`` of ``features`` and ``values``.

    Each feature appears at most once per row.
    """

    features: np.ndarray
    values: np.ndarray
    borders: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        sizes = self.borders[indices + 1] - self.borders[indices]
        positions = concat_ranges(self.borders[indices], sizes)
        return SparseRows(
            self.features[positions], self.values[positions], sizes_to_offsets(sizes)
        )


@dataclass(frozen=True)
class FitSettings:
    """Training hyperparameters.

    AdaGrad runs for ``steps`` mini-batches regardless of dataset size. The L2 penalty applies each time a feature is
    updated.
    """

    rank: int = 8
    steps: int = 800
    batch_rows: int = 64
    learning_rate: float = 0.2
    factor_learning_rate: float = 0.02
    penalty: float = 1e-3
    seed: int = 0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class FactorisationMachine:
    """A binary classifier with margin ``bias + sum(w[i] x[i]) + sum over i < j of <v[i], v[j]> x[i] x[j]``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.margins(rows))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute margins in linear time: pairwise interactions sum to (squared sum - sum of squares) / 2."""
        terms = self.factors[rows.features] * rows.values[:, None]
        sums = segment_sums(terms, rows.borders, np.float64)
        unary = self.weights[rows.features] * rows.values - 0.5 * np.einsum(
            "ij,ij->i", terms, terms
        )
        return (
            self.bias
            + segment_sums(unary, rows.borders, np.float64)
            + 0.5 * (sums**2).sum(axis=1),
            terms,
            sums,
        )

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the active features and the mean log loss gradients for the bias and their weights and factors."""
        margins, terms, sums = self._forward(rows)
        errors = (_sigmoid(margins) - labels) / len(labels)
        row_ids = offsets_to_segment_ids(rows.borders)
        active, inverse = np.unique(rows.features, return_inverse=True)
        grads = errors[row_ids] * rows.values
        factor_grad = [
            np.bincount(inverse, grads * other_sum, len(active))
            for other_sum in (sums[row_ids] - terms).T
        ]
        return (
            active,
            errors.sum(keepdims=True),
            np.bincount(inverse, grads, len(active)),
            np.stack(factor_grad, axis=1),
        )


def fit_factorisation_machine(
    rows: SparseRows, labels: np.ndarray, num_features: int, settings: FitSettings
) -> FactorisationMachine:
    """Fit by minimising the L2-regularised log loss. With no training examples, the model always predicts 0.5."""
    rng = np.random.default_rng(settings.seed)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    factors = rng.normal(
        0, 0.01 * (len(labels) > 0), (num_features, settings.rank)
    ).astype(np.float32)
    model = FactorisationMachine(
        np.log([prior / (1 - prior)]), np.zeros(num_features, np.float32), factors
    )
    accumulators = {
        name: np.full_like(values, 1e-3) for name, values in vars(model).items()
    }

    def apply_adagrad(
        name: str,
        active: np.ndarray | slice,
        grad: np.ndarray,
        lr: float,
        penalty: float,
    ) -> None:
        values = getattr(model, name)
        grad = grad + penalty * values[active]
        accumulators[name][active] += grad**2
        values[active] -= lr * grad / np.sqrt(accumulators[name][active])

    epochs = -(-settings.steps * settings.batch_rows // max(1, len(labels)))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(epochs)]
    )
    for start in range(
        0,
        min(len(shuffled_indices), settings.steps * settings.batch_rows),
        settings.batch_rows,
    ):
        batch = shuffled_indices[start : start + settings.batch_rows]
        active, bias_grad, weight_grad, factor_grad = model.gradients(
            rows.take(batch), labels[batch]
        )
        apply_adagrad("bias", slice(None), bias_grad, settings.learning_rate, 0)
        apply_adagrad(
            "weights", active, weight_grad, settings.learning_rate, settings.penalty
        )
        apply_adagrad(
            "factors",
            active,
            factor_grad,
            settings.factor_learning_rate,
            settings.penalty,
        )
    return model
