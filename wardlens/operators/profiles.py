"""Descriptive statistics for labelled patient features: distributions and association with the label."""

from itertools import combinations

import numpy as np
from pyspark.ml.feature import StandardScaler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame

from wardlens.functions.columns import named_exprs
from wardlens.operators.evaluation import compute_auc
from wardlens.operators.ordering import compute_exact_medians
from wardlens.operators.vectors import PatientFeatures
from wardlens.runtime import create_small_dataframe


def profile_by_label(patients: PatientFeatures) -> DataFrame:
    """Compute the non-null count, missing rate, mean, standard deviation and exact median per label and feature."""
    cells = patients.cells()
    summary_stats = cells.groupBy("label", "feature").agg(
        *named_exprs(
            patients="count(value)",
            missing_share="count_if(value IS NULL) / count(*)",
            mean_value="avg(value)",
            deviation="stddev_samp(value)",
        )
    )
    return summary_stats.join(
        compute_exact_medians(cells.where("value IS NOT NULL"), ["label", "feature"]),
        ["label", "feature"],
    )


def compute_univariate_auc(patients: PatientFeatures, decimals: int = 6) -> DataFrame:
    """Compute each feature's ROC AUC, treating missing values as 0. An AUC near 0 or 1 indicates label leakage.

    Values are rounded to ``decimals`` places so that means differing only by summation order count as ties.
    """
    cells = patients.cells()
    non_null_counts = cells.groupBy("feature").agg(
        *named_exprs(
            positives_with="count(value) FILTER (WHERE label = 1)",
            negatives_with="count(value) FILTER (WHERE label = 0)",
        )
    )
    scores = cells.selectExpr(
        "feature", "label", f"coalesce(round(value, {decimals}), 0D) AS score"
    )
    return non_null_counts.join(
        compute_auc(scores, ["feature"]).select("feature", "auc"), "feature"
    )


def _compute_correlation_matrix(patients: PatientFeatures) -> np.ndarray:
    """Return the Pearson correlation matrix in vector index order, with NaN where a variable is constant.

    Spark treats any variance below a fixed threshold as zero, so the variables are standardized first.
    """
    num_features = len(patients.names)
    if len(patients.rows.take(2)) < 2:
        return np.full((num_features, num_features), np.nan)
    vectors = patients.dense()
    scaled = (
        StandardScaler(withMean=True, inputCol="features", outputCol="scaled")
        .fit(vectors)
        .transform(vectors)
    )
    return np.clip(Correlation.corr(scaled, "scaled").first()[0].toArray(), -1.0, 1.0)


def compute_feature_correlations(patients: PatientFeatures) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and ``label``; null if either variable is constant.

    A single pass accumulates a matrix sized by the number of features, so patient rows are not shuffled.
    """
    features_with_label = patients.rows.selectExpr(
        "array_append(feature_values, double(label)) AS feature_values"
    )
    names = (*patients.names, "label")
    matrix = _compute_correlation_matrix(PatientFeatures(features_with_label, names))
    pairs = [
        (
            *sorted([names[i], names[j]]),
            None if np.isnan(matrix[i, j]) else float(matrix[i, j]),
        )
        for i, j in combinations(range(len(names)), 2)
    ]
    return create_small_dataframe(
        features_with_label.sparkSession,
        pairs,
        "feature_a string, feature_b string, correlation double",
    )
