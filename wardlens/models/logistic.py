"""Logistic regression on the named features: an SVM alternative with probabilities and interpretable coefficients."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.vectors import dot
from wardlens.models.reduction import Scaling, fit_scaling
from wardlens.operators.vectors import vectors_to_arrays
from wardlens.rules import ModelSettings

TOLERANCE = 1e-8


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A model of the outcome's log odds: ``intercept`` plus each coefficient times its standardized feature."""

    scaling: Scaling
    coefficients: np.ndarray
    intercept: float

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Replace unscaled ``features`` with the ``probability`` of the outcome."""
        log_odds = dot("point", self.coefficients, self.intercept)
        points = vectors_to_arrays(self.scaling.transform(vectors))
        return points.withColumn("probability", 1 / (1 + F.exp(-log_odds))).drop(
            "point"
        )


def fit_logistic(examples: DataFrame, settings: ModelSettings) -> LogisticModel | None:
    """Minimize mean log loss plus an L2 penalty. Return None for single-class data, where no minimum exists."""
    if not examples.selectExpr("min(label) < max(label)").first()[0]:
        return None
    scaling = fit_scaling(examples)
    estimator = LogisticRegression(
        regParam=settings.regularization,
        maxIter=settings.iterations,
        tol=TOLERANCE,
        standardization=False,
    )
    model = estimator.fit(scaling.transform(examples))
    return LogisticModel(scaling, model.coefficients.toArray(), model.intercept)
