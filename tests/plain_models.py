"""NumPy reference implementations of the risk model stages, using different algorithms from the library."""

from typing import NamedTuple

import numpy as np
import pandas as pd


class Cohort(NamedTuple):
    """Features and labels sorted by patient ID. Missing features are NaN in ``table``."""

    table: pd.DataFrame
    labels: np.ndarray

    @classmethod
    def of(cls, features: pd.DataFrame) -> "Cohort":
        """Build a cohort from a long-format table whose first column is the patient ID."""
        patient_col = features.columns[0]
        table = features.pivot(index=patient_col, columns="feature", values="value")
        return cls(table, features.groupby(patient_col)["label"].max().to_numpy())

    @property
    def points(self) -> np.ndarray:
        return self.table.fillna(0).to_numpy()


def standardize(features: np.ndarray, train_features: np.ndarray) -> np.ndarray:
    stddevs = train_features.std(axis=0, ddof=1)
    return (features - train_features.mean(axis=0)) / np.where(
        stddevs > 0, stddevs, np.inf
    )


def components(
    train_features: np.ndarray, n_components: int = 10
) -> tuple[np.ndarray, np.ndarray]:
    """Return all PCA eigenvalues in descending order and the sign-normalized loadings of the top ``n_components``."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov(standardize(train_features, train_features).T)
    )
    loadings = eigenvectors[:, ::-1][:, :n_components]
    return eigenvalues[::-1], loadings * np.sign(
        loadings[np.abs(loadings).argmax(axis=0), np.arange(n_components)]
    )


def project(
    features: np.ndarray, train_features: np.ndarray, n_components: int = 10
) -> np.ndarray:
    return (
        standardize(features, train_features)
        @ components(train_features, n_components)[1]
    )


def objective(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    reg_param: float = 0.1,
) -> float:
    return (
        np.maximum(0, 1 - (2 * labels - 1) * (features @ weights)).mean()
        + reg_param / 2 * weights @ weights
    )


def solve_svm_dual(
    features: np.ndarray, labels: np.ndarray, reg_param: float = 0.1
) -> np.ndarray:
    """Fit an SVM by dual coordinate ascent. The objective is flat, so accurate weights need a tiny duality gap."""
    signed_features = features * (2 * labels - 1)[:, None]
    scale = reg_param * len(signed_features)
    duals = np.zeros(len(signed_features))
    weights = np.zeros(features.shape[1])
    rng = np.random.default_rng(0)
    while (
        objective(features, labels, weights, reg_param)
        - (duals.mean() - reg_param / 2 * weights @ weights)
        > 1e-8
    ):
        for i in rng.permutation(len(signed_features)):
            row = signed_features[i]
            delta = (
                min(1, max(0, duals[i] + scale * (1 - row @ weights) / (row @ row)))
                - duals[i]
            )
            duals[i] += delta
            weights += delta * row / scale
    return weights


def run_gradient_descent(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the weights after each of 100 gradient descent steps."""
    signs = 2 * labels - 1
    weight_history = [np.zeros(features.shape[1])]
    for step in range(1, 101):
        violates_margin = signs * (features @ weight_history[-1]) < 1
        gradient = 0.1 * weight_history[-1] - (
            signs * violates_margin
        ) @ features / len(features)
        weight_history.append(weight_history[-1] - 2 / np.sqrt(step) * gradient)
    return np.array(weight_history[1:])


def assert_svm_scores(
    scores: np.ndarray,
    features: np.ndarray,
    train_features: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Assert that ``scores`` are margins of ``features`` under weights with a training loss within 1% of optimal."""
    weights = np.linalg.lstsq(features, scores)[0]
    np.testing.assert_allclose(features @ weights, scores, atol=1e-8)
    assert objective(train_features, labels, weights) <= 1.01 * objective(
        train_features, labels, solve_svm_dual(train_features, labels)
    )
