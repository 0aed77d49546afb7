"""Linear support vector machine training on examples with a ``label`` and a ``features`` vector."""

import warnings

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.vectors import dot
from wardlens.models.descent import LinearSvm, run_gradient_descent, compute_step_sizes
from wardlens.rules import ModelSettings
from wardlens.runtime import materialize

SHORT_FIT_ITERATIONS = (7, 18)
DUALITY_GAP_TOLERANCE = 0.005
# Half-widths of the band around a margin of 1 in which dual variables are fractional when computing the duality gap.
MARGIN_BANDS = (0.01, 0.1)

# Declaring both classes lets the solver accept a training set in which only one of them occurs.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def compute_objective_and_gap(
    examples: DataFrame, weights: np.ndarray, regularization: float
) -> tuple[float, float]:
    """Return the objective at ``weights`` and the duality gap, which bounds its distance from the minimum.

    Any per-example dual variables in [0, 1] give a dual objective, which is a lower bound on the primal objective.
    Here each dual variable decreases linearly from 1 to 0 as the example's margin crosses 1.
    """

    def build_dual_terms_sql(half_width: float) -> str:
        alpha = f"least(1D, greatest(0D, 0.5 + (1 - margin) / {2 * half_width}D))"
        weighted_means = ", ".join(
            f"avg({alpha} * sign * point[{index}])" for index in range(len(weights))
        )
        return f"array(avg({alpha}), {weighted_means})"

    hinge_loss, *dual_terms = (
        examples.select(
            F.expr("2 * label - 1 AS sign"),
            vector_to_array(F.col("features")).alias("point"),
        )
        .withColumn("margin", F.col("sign") * dot("point", weights))
        .selectExpr(
            "avg(greatest(0D, 1 - margin))", *map(build_dual_terms_sql, MARGIN_BANDS)
        )
        .first()
    )
    objective = float(hinge_loss + regularization / 2 * weights @ weights)
    lower_bound = max(
        avg_alpha - float(np.dot(means, means)) / (2 * regularization)
        for avg_alpha, *means in dual_terms
    )
    return objective, objective - lower_bound


def split_iteration_budget(iterations: int) -> list[int]:
    """Split ``iterations`` into increasing per-fit iteration limits that sum to it."""
    budgets = []
    for short_budget in SHORT_FIT_ITERATIONS:
        if iterations - sum(budgets) > 2 * short_budget:
            budgets.append(short_budget)
    return [*budgets, iterations - sum(budgets)]


def fit_svm(examples: DataFrame, settings: ModelSettings) -> LinearSvm:
    """Minimize hinge loss plus an L2 penalty, with no intercept, on vectors of length ``settings.components``.

    Hinge loss is non-smooth, so the optimizer spends most of its passes over the data on line searches with negligible
    gain, and it cannot resume a fit. Short fits are therefore tried first, stopping as soon as the duality gap proves
    that one is within 0.5% of the minimum. All fits share a budget of ``settings.iterations``. If it is exhausted
    before convergence is proven, the last fit is returned with a warning.
    """
    if settings.solver == "descent":
        return run_gradient_descent(
            examples,
            np.zeros(settings.components),
            compute_step_sizes(settings),
            settings.regularization,
        )[-1]

    train_df = materialize(
        examples.select(
            F.expr("double(label)").alias("label", metadata=BINARY_LABEL_METADATA),
            "features",
        )
    )
    estimator = LinearSVC(
        regParam=settings.regularization, fitIntercept=False, standardization=False
    )
    for iterations in split_iteration_budget(settings.iterations):
        weights = estimator.setMaxIter(iterations).fit(train_df).coefficients.toArray()
        objective, gap = compute_objective_and_gap(
            train_df, weights, settings.regularization
        )
        if gap <= DUALITY_GAP_TOLERANCE * (objective - gap):
            break
    else:
        warnings.warn(
            f"the SVM's objective of {objective:.4g} may lie up to {gap:.2g} above its minimum",
            stacklevel=2,
        )
    return LinearSvm(weights, objective)
