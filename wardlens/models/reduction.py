"""Standardization and PCA dimensionality reduction of patient vectors.

All transforms read and replace the vector column ``features``, which may be dense or sparse.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.feature import (
    PCA,
    ElementwiseProduct,
    PCAModel,
    StandardScaler,
    StandardScalerModel,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

COLUMN_PARAMS = {"inputCol": "features", "outputCol": "transformed"}

# Tolerances for treating loading magnitudes as tied, and an explained variance ratio as floating-point noise.
TIE_TOLERANCE = 1e-9
RELATIVE_NOISE_TOLERANCE = 1e-13


def _transform_features(stage: Transformer, vectors: DataFrame) -> DataFrame:
    return stage.transform(vectors).selectExpr(
        "* EXCEPT (features, transformed)", "transformed AS features"
    )


@dataclass(frozen=True)
class Scaling:
    """The mean and sample standard deviation of each feature. A constant feature scales to 0."""

    model: StandardScalerModel

    @cached_property
    def means(self) -> np.ndarray:
        return self.model.mean.toArray()

    @cached_property
    def deviations(self) -> np.ndarray:
        return self.model.std.toArray()

    def transform(self, vectors: DataFrame) -> DataFrame:
        return _transform_features(self.model, vectors)


@dataclass(frozen=True)
class Components:
    """Principal components by descending variance, each signed so that its largest-magnitude loading is positive.

    An eigenvector's sign is arbitrary; normalizing it makes runs comparable. Ties go to the first feature.
    """

    model: PCAModel

    @cached_property
    def _unsigned(self) -> np.ndarray:
        return self.model.pc.toArray()

    @cached_property
    def _signs(self) -> np.ndarray:
        magnitudes = np.abs(self._unsigned)
        max_indices = np.argmax(
            magnitudes >= magnitudes.max(axis=0) - TIE_TOLERANCE, axis=0
        )
        return np.sign(self._unsigned[max_indices, np.arange(len(max_indices))])

    @property
    def loadings(self) -> np.ndarray:
        """The loading matrix, with one row per feature and one column per component."""
        return self._unsigned * self._signs

    @cached_property
    def variance_shares(self) -> np.ndarray:
        return np.nan_to_num(self.model.explainedVariance.toArray())

    def transform(self, vectors: DataFrame, mute_noise: bool = False) -> DataFrame:
        """Project vectors onto the components, without centring them.

        ``mute_noise`` zeroes out components that have no variance in the training data. A solver that
        rescales its inputs would otherwise amplify their floating-point noise.
        """
        factors = (
            self._signs * (self.variance_shares > RELATIVE_NOISE_TOLERANCE)
            if mute_noise
            else self._signs
        )
        return _transform_features(
            ElementwiseProduct(scalingVec=Vectors.dense(factors), **COLUMN_PARAMS),
            _transform_features(self.model, vectors),
        )


@dataclass(frozen=True)
class Reduction:
    """Standard scaling followed by PCA on the scaled vectors."""

    scaling: Scaling
    components: Components

    @property
    def variances(self) -> np.ndarray:
        """The components' eigenvalues. Each non-constant feature adds 1 to the total variance."""
        return self.components.variance_shares * np.count_nonzero(
            self.scaling.deviations
        )

    def transform(self, vectors: DataFrame) -> DataFrame:
        return self.components.transform(
            self.scaling.transform(vectors), mute_noise=True
        )


def _check_component_count(vectors: DataFrame, num_components: int) -> None:
    sample = vectors.select("features").take(2)
    num_features = sample[0].features.size if sample else 0
    if not 1 <= num_components <= num_features:
        raise ValueError(
            f"cannot take {num_components} principal components of {num_features} features"
        )
    if len(sample) < 2:
        raise ValueError("principal components need at least two patients")


def fit_scaling(vectors: DataFrame) -> Scaling:
    return Scaling(
        StandardScaler(withMean=True, withStd=True, **COLUMN_PARAMS).fit(vectors)
    )


def fit_components(vectors: DataFrame, num_components: int) -> Components:
    """Fit PCA without scaling the vectors; ``num_components`` must be between 1 and the number of features."""
    _check_component_count(vectors, num_components)
    return Components(PCA(k=num_components, **COLUMN_PARAMS).fit(vectors))


def fit_reduction(vectors: DataFrame, num_components: int) -> Reduction:
    """Fit a standard scaler, then the top ``num_components`` principal components of the scaled vectors."""
    _check_component_count(vectors, num_components)
    scaling = fit_scaling(vectors)
    return Reduction(
        scaling,
        Components(
            PCA(k=num_components, **COLUMN_PARAMS).fit(scaling.transform(vectors))
        ),
    )
