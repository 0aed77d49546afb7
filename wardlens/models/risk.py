"""The risk model: standard scaling, PCA and a linear SVM, stored as a few small arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.vectors import dot
from wardlens.models.reduction import Reduction, fit_reduction
from wardlens.models.svm import fit_svm
from wardlens.operators.vectors import PatientFeatures, vectors_to_arrays
from wardlens.rules import ModelSettings


@dataclass(frozen=True, eq=False)
class RiskModel:
    """A fitted scaler, PCA and SVM. All are linear, so scoring reduces to one dot product on the unscaled features.

    Attributes:
        names: The feature name at each vector index.
        means: The mean of each feature.
        deviations: The sample standard deviation of each feature.
        loadings: The loading matrix, with one row per feature and one column per component.
        weights: The SVM's weight for each component.
    """

    names: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    loadings: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, names: Sequence[str], reduction: Reduction, weights: np.ndarray
    ) -> "RiskModel":
        """Build a model that applies ``weights`` to the leading components of ``reduction``."""
        scaling = reduction.scaling
        loadings = reduction.components.loadings[:, : len(weights)]
        return cls(tuple(names), scaling.means, scaling.deviations, loadings, weights)

    def _per_unit(self, coefs_per_std: np.ndarray) -> np.ndarray:
        return np.divide(
            coefs_per_std,
            self.deviations,
            out=np.zeros_like(coefs_per_std),
            where=self.deviations > 0,
        )

    def _linear(self, coefs_per_std: np.ndarray) -> Column:
        coefs_per_unit = self._per_unit(coefs_per_std)
        return dot("point", coefs_per_unit, -coefs_per_unit @ self.means)

    @property
    def feature_weights(self) -> np.ndarray:
        """The change in margin per standard deviation of each feature."""
        return self.loadings @ self.weights

    @property
    def weights_per_unit(self) -> np.ndarray:
        """The change in margin per unit of each feature; 0 for a constant feature."""
        return self._per_unit(self.feature_weights)

    def margin(self) -> Column:
        """Return the raw margin of the array column ``point``. Higher means that the outcome is more likely."""
        return self._linear(self.feature_weights)

    def project(self, vectors: DataFrame) -> DataFrame:
        """Standardize ``features`` and project them onto the model's principal components."""
        projections = F.array(*(self._linear(loading) for loading in self.loadings.T))
        return (
            vectors_to_arrays(vectors)
            .withColumn("features", array_to_vector(projections))
            .drop("point")
        )

    def score(self, vectors: DataFrame) -> DataFrame:
        """Replace unscaled ``features``, ordered as in ``names``, with their margin ``score``."""
        return (
            vectors_to_arrays(vectors).withColumn("score", self.margin()).drop("point")
        )

    def score_by_name(self, patients: PatientFeatures) -> DataFrame:
        """Return each patient's ``score`` and ``known_features`` count, ignoring features unknown to the model."""
        return self.score(
            patients.aligned(self.names).counted("known_features").dense()
        )


def fit_risk_model(
    train_df: DataFrame,
    names: Sequence[str],
    settings: ModelSettings,
    reduction_df: DataFrame | None = None,
) -> RiskModel:
    """Fit the scaler and PCA on ``reduction_df`` (``train_df`` by default), then fit the SVM on ``train_df``."""
    reduction = fit_reduction(
        train_df if reduction_df is None else reduction_df, settings.components
    )
    return RiskModel.of(
        names, reduction, fit_svm(reduction.transform(train_df), settings).weights
    )
