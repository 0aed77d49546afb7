"""Queries for each stage of the risk model pipeline, and for alternative models of the same cohort."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.codes import string_array_sql
from wardlens.models.clusters import cluster_patients, fit_mixture
from wardlens.models.descent import run_gradient_descent, compute_step_sizes
from wardlens.models.logistic import fit_logistic
from wardlens.models.reduction import fit_reduction, fit_scaling
from wardlens.models.risk import fit_risk_model
from wardlens.models.svm import fit_svm
from wardlens.models.validation import with_split
from wardlens.operators.evaluation import rank_by_risk
from wardlens.operators.vectors import explode_vectors
from wardlens.queries._inputs import rename_to_subject_id, load_labelled_features
from wardlens.rules import CORRECTED, DEFAULT_SETTINGS, ModelSettings
from wardlens.runtime import create_small_dataframe


def _compute_pca_features(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = load_labelled_features(spark, data_dir).stored().dense()
    return fit_reduction(examples, DEFAULT_SETTINGS.components).transform(examples)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each feature across all patients, treating missing values as 0."""
    features = load_labelled_features(spark, data_dir).stored()
    examples = features.dense()
    long_df = explode_vectors(
        fit_scaling(examples).transform(examples) if features.names else examples
    )
    return rename_to_subject_id(
        long_df,
        "subject_id",
        f"{string_array_sql(features.names)}[feature_id] AS feature",
        "value",
    )


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on the standardized vectors and return the loadings and variances of the top ten components."""
    features = load_labelled_features(spark, data_dir).stored()
    reduction = fit_reduction(features.dense(), DEFAULT_SETTINGS.components)
    components = zip(
        reduction.components.loadings.T,
        reduction.variances,
        reduction.components.variance_shares,
    )
    rows = [
        (component, name, loading, variance, variance_ratio)
        for component, (loadings, variance, variance_ratio) in enumerate(
            components, start=1
        )
        for name, loading in zip(features.names, loadings)
    ]
    schema = "component int, feature string, loading double, variance double, variance_share double"
    return create_small_dataframe(spark, rows, schema)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each labelled patient's features onto the top ten principal components."""
    long_df = explode_vectors(_compute_pca_features(spark, data_dir), "place")
    return rename_to_subject_id(
        long_df, "subject_id", "label", "place + 1 AS component", "value"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign patients with at least one feature to a reproducible random 60/40 train/test split."""
    patients = load_labelled_features(spark, data_dir).rows.select(
        "patient_id", "label"
    )
    return rename_to_subject_id(with_split(patients, DEFAULT_SETTINGS))


def svm_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM on all patients' principal components and return its weights and objective."""
    svm = fit_svm(_compute_pca_features(spark, data_dir), DEFAULT_SETTINGS)
    rows = [
        (component, weight, svm.objective)
        for component, weight in enumerate(svm.weights, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "component int, weight double, objective double"
    )


def svm_descent_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SVM weights and objective after each of 100 gradient descent steps, to check convergence."""
    settings = DEFAULT_SETTINGS
    initial_weights = np.zeros(settings.components)
    trace = run_gradient_descent(
        _compute_pca_features(spark, data_dir),
        initial_weights,
        compute_step_sizes(settings),
        settings.regularization,
    )
    rows = [
        (iteration, component, weight, svm.objective)
        for iteration, svm in enumerate(trace[1:], start=1)
        for component, weight in enumerate(svm.weights, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "iteration int, component int, weight double, objective double"
    )


def svm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every patient by raw SVM margin."""
    features = load_labelled_features(spark, data_dir).stored()
    examples = features.dense()
    scores = fit_risk_model(examples, features.names, DEFAULT_SETTINGS).score(examples)
    return rename_to_subject_id(
        rank_by_risk(scores), "subject_id", "label", "score", "rank AS risk_rank"
    )


def feature_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's weight in the SVM fitted by gradient descent, per standard deviation and per unit."""
    features = load_labelled_features(spark, data_dir).stored()
    model = fit_risk_model(
        features.dense(), features.names, ModelSettings(solver="descent")
    )
    rows = zip(model.names, model.feature_weights, model.weights_per_unit)
    return create_small_dataframe(
        spark, rows, "feature string, weight double, weight_per_unit double"
    )


def logistic_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on corrected features; return coefficients and odds ratios per standard deviation."""
    features = load_labelled_features(spark, data_dir, CORRECTED).stored()
    model = fit_logistic(features.dense(), DEFAULT_SETTINGS)
    terms = (
        []
        if model is None
        else [*zip(features.names, model.coefficients), ("intercept", model.intercept)]
    )
    rows = [(term, coefficient, math.exp(coefficient)) for term, coefficient in terms]
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, odds_ratio double"
    )


def patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign patients to four k-means clusters in PCA space, keeping labels to compare shock prevalence."""
    return rename_to_subject_id(
        cluster_patients(_compute_pca_features(spark, data_dir)),
        "subject_id",
        "label",
        "cluster",
        "distance",
    )


def patient_mixture_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's membership probabilities under a four-component Gaussian mixture in PCA space."""
    pca_df = _compute_pca_features(spark, data_dir)
    memberships = fit_mixture(pca_df).memberships(pca_df)
    return rename_to_subject_id(
        memberships, "subject_id", "label", "profile", "membership", "most_likely"
    )
