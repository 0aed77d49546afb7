"""Tests for the model stages on small synthetic vectors, including degenerate cases."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.functions import array_to_vector

from tests import plain_models as plain
from tests.support import at, make_records, collect_sorted_rows
from wardlens.models.clusters import NUM_BUCKETS, fit_mixture, repartition_by_patient
from wardlens.models.logistic import fit_logistic
from wardlens.models.reduction import fit_components, fit_reduction, fit_scaling
from wardlens.models.risk import fit_risk_model
from wardlens.models.saved import SavedModel
from wardlens.models.svm import (
    compute_objective_and_gap,
    fit_svm,
    split_iteration_budget,
)
from wardlens.models.validation import (
    grid_search,
    evaluate_holdout,
    with_fold,
    with_split,
)
from wardlens.operators.vectors import PatientFeatures
from wardlens.plans.study import run_study_on_records, train_and_evaluate
from wardlens.rules import CORRECTED, DEFAULT_SETTINGS, ModelSettings
from wardlens.runtime import materialize, create_small_dataframe

SMALL_MODEL_SETTINGS = ModelSettings(components=3, iterations=10)
FEATURE_NAMES = ("a", "b", "c", "d")


def make_patients_df(spark, points, labels=None):
    rows = zip(
        range(len(points)),
        [0] * len(points) if labels is None else labels,
        map(list, points),
    )
    patients_df = create_small_dataframe(
        spark, rows, "patient_id bigint, label int, feature_values array<double>"
    )
    return materialize(patients_df.coalesce(2))


def make_examples_df(spark, points, labels=None):
    return make_patients_df(spark, points, labels).select(
        "patient_id", "label", array_to_vector("feature_values").alias("features")
    )


def collect_feature_matrix(vectors_df):
    return np.array(
        [row.features.toArray() for row in vectors_df.orderBy("patient_id").collect()]
    )


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 400)
    return (
        rng.normal(np.outer(labels, [1, -2, 0, 1]), [1, 3, 1, 2]) + [0, 100, 5, 0],
        labels,
    )


def test_scaling_uses_sample_stddev_and_zeroes_constant_features(spark):
    vectors_df = make_examples_df(spark, [[0.1, 1], [0.1, 3]])
    scaler = fit_scaling(vectors_df)
    assert_allclose(
        collect_feature_matrix(scaler.transform(vectors_df)),
        [[0, -(0.5**0.5)], [0, 0.5**0.5]],
    )
    assert_allclose(
        collect_feature_matrix(scaler.transform(make_examples_df(spark, [[9, 4]]))),
        [[0, 2**0.5]],
    )


def test_single_patient_scales_to_zero(spark):
    vectors_df = make_examples_df(spark, [[5, 1]])
    assert_allclose(
        collect_feature_matrix(fit_scaling(vectors_df).transform(vectors_df)), [[0, 0]]
    )


@pytest.mark.parametrize("count", [0, 5])
def test_pca_rejects_invalid_component_counts(spark, sample, count):
    with pytest.raises(ValueError, match=f"{count} principal components of 4 features"):
        fit_components(make_examples_df(spark, sample[0]), count)


def test_study_requires_at_least_ten_features(spark):
    records = make_records(
        spark,
        chart=[(1, "211", at(), 70), (2, "618", at(), 18)],
        diagnoses=[(3, "78552")],
    )
    with pytest.raises(ValueError, match="10 principal components of 3 features"):
        run_study_on_records(records)


def test_projection_is_uncentred_and_equal_for_sparse_and_dense_vectors(spark, sample):
    points = np.where(sample[0] > 1, sample[0], 0)
    patient_features = PatientFeatures(
        make_patients_df(spark, np.where(points > 0, points, None)), FEATURE_NAMES
    )
    components = fit_components(patient_features.sparse(), 4)
    assert_allclose(
        components.loadings,
        fit_components(patient_features.dense(), 4).loadings,
        atol=1e-9,
    )
    for vectors_df in (patient_features.sparse(), patient_features.dense()):
        assert_allclose(
            collect_feature_matrix(components.transform(vectors_df)),
            points @ components.loadings,
            atol=1e-9,
        )


def test_first_feature_determines_sign_of_tied_loadings(spark):
    reduction = fit_reduction(make_examples_df(spark, [[1, -3], [2, -6], [4, -12]]), 1)
    assert_allclose(reduction.components.loadings, [[0.5**0.5], [-(0.5**0.5)]])
    assert_allclose(reduction.variances, [2])


def test_duality_gap_bounds_suboptimality(spark, sample):
    points = plain.standardize(sample[0], sample[0])
    labels = sample[1]
    optimal_weights = plain.solve_svm_dual(points, labels)
    for weights in (optimal_weights, optimal_weights + 0.1, np.zeros(4)):
        objective, gap = compute_objective_and_gap(
            make_examples_df(spark, points, labels), weights, 0.1
        )
        assert objective == pytest.approx(plain.objective(points, labels, weights))
        assert objective - gap <= plain.objective(points, labels, optimal_weights)


def test_zero_variance_components_do_not_affect_svm_scores(spark, sample):
    points = np.column_stack([sample[0], sample[0] @ [1, 2, 0, 0], np.ones(400)])
    labels = sample[1]
    examples_df = make_examples_df(spark, points, labels)
    scores = collect_sorted_rows(
        fit_risk_model(examples_df, "abcdef", ModelSettings(components=6)).score(
            examples_df
        )
    )
    projected = plain.project(points, points, 4)
    plain.assert_svm_scores(
        np.array([score for *_, score in scores]), projected, projected, labels
    )


def test_single_class_yields_svm_but_no_auc_or_logistic_model(spark, sample):
    examples_df = make_examples_df(spark, sample[0])
    assert np.isfinite(
        fit_svm(examples_df, ModelSettings(components=4, iterations=5)).weights
    ).all()
    assert (
        train_and_evaluate(examples_df, examples_df, SMALL_MODEL_SETTINGS).auc is None
    )
    assert fit_logistic(examples_df, SMALL_MODEL_SETTINGS) is None


def test_mean_logistic_probability_matches_positive_rate(spark, sample):
    examples_df = make_examples_df(spark, *sample)
    predictions_df = fit_logistic(examples_df, DEFAULT_SETTINGS).predict(examples_df)
    assert predictions_df.selectExpr("avg(probability)").first()[0] == pytest.approx(
        sample[1].mean(), abs=1e-4
    )


def test_holdout_patient_does_not_leak_into_other_scores(spark, sample):
    points, labels = sample
    scores_before = collect_sorted_rows(
        evaluate_holdout(
            make_examples_df(spark, points, labels), FEATURE_NAMES, SMALL_MODEL_SETTINGS
        ).scores
    )
    holdout_id = next(
        patient_id for patient_id, _, split, _ in scores_before if split == "test"
    )
    perturbed_points = points.copy()
    perturbed_points[holdout_id] *= 50
    scores_after = collect_sorted_rows(
        evaluate_holdout(
            make_examples_df(spark, perturbed_points, labels),
            FEATURE_NAMES,
            SMALL_MODEL_SETTINGS,
        ).scores
    )
    assert [
        old[0]
        for old, new in zip(scores_before, scores_after)
        if abs(old[-1] - new[-1]) > 1e-9
    ] == [holdout_id]


def test_grid_search_returns_null_auc_for_invalid_component_counts(spark, sample):
    grid_df = grid_search(
        make_examples_df(spark, *sample),
        FEATURE_NAMES,
        SMALL_MODEL_SETTINGS,
        [1, 5],
        [0.1, 1.0],
    )
    assert [
        (num_components, auc is None, is_best)
        for num_components, auc, is_best in collect_sorted_rows(
            grid_df, "components", "auc", "best"
        )
    ] == [
        (1, False, False),
        (1, False, True),
        (5, True, False),
        (5, True, False),
    ]


def test_splits_and_folds_have_expected_sizes_and_depend_only_on_id_and_seed(spark):
    numeric_ids_df = spark.range(20_000).toDF("patient_id")
    string_ids_df = numeric_ids_df.repartition(5).selectExpr(
        "string(patient_id) AS patient_id"
    )

    def get_train_ids(patients_df, settings):
        return {
            int(row.patient_id)
            for row in with_split(patients_df, settings)
            .where("split = 'train'")
            .collect()
        }

    train_ids = get_train_ids(numeric_ids_df, DEFAULT_SETTINGS)
    assert (
        train_ids
        == get_train_ids(string_ids_df, DEFAULT_SETTINGS)
        != get_train_ids(numeric_ids_df, ModelSettings(seed=1))
    )
    assert len(train_ids) == pytest.approx(12_000, abs=283)
    fold_counts = collect_sorted_rows(
        with_fold(numeric_ids_df, 5, 42).groupBy("fold").count()
    )
    assert fold_counts == [
        (fold, pytest.approx(4_000, rel=0.05)) for fold in range(1, 6)
    ]


def test_saved_model_reproduces_scores_and_matches_features_by_name(
    spark, sample, tmp_path
):
    model = fit_risk_model(
        make_examples_df(spark, *sample), FEATURE_NAMES, SMALL_MODEL_SETTINGS
    )
    SavedModel(model, CORRECTED).save(spark, str(tmp_path))
    loaded = SavedModel.load(spark, str(tmp_path))
    assert loaded.rules == CORRECTED
    new_patient_features = PatientFeatures(
        make_patients_df(spark, [[7.0, 2.0, 1.0], [7.0, None, None]]),
        ("unknown", "d", "a"),
    )
    scores = collect_sorted_rows(
        loaded.model.score_by_name(new_patient_features),
        "patient_id",
        "known_features",
        "score",
    )
    expected = collect_sorted_rows(
        model.score(make_examples_df(spark, [[1, 0, 0, 2], [0, 0, 0, 0]])),
        "patient_id",
        "score",
    )
    assert scores == [(0, 2, expected[0][1]), (1, 0, expected[1][1])]


def test_svm_respects_iteration_budget_and_warns_if_convergence_is_unverified(
    spark, sample
):
    assert all(
        sum(split_iteration_budget(budget)) == budget for budget in range(1, 101)
    )
    with pytest.warns(UserWarning, match="above its minimum"):
        fit_svm(
            make_examples_df(spark, *sample), ModelSettings(components=4, iterations=1)
        )


def test_small_cohort_is_distributed_across_all_clustering_partitions(spark, sample):
    partition_ids_df = (
        repartition_by_patient(make_examples_df(spark, *sample), NUM_BUCKETS)
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids_df.count() == NUM_BUCKETS


def test_mixture_memberships_match_posterior_including_outlier(spark):
    rng = np.random.default_rng(2)
    points = np.concatenate(
        [rng.normal(mean, stddev, (150, 3)) for mean, stddev in ((0, 1), (3, 1.5))]
    )
    mixture = fit_mixture(make_examples_df(spark, points), profiles=2, buckets=2)
    points = np.concatenate([points, [[90, -70, 80]]])
    log_joint = np.column_stack(
        [
            np.log(weight)
            - np.linalg.slogdet(covariance)[1] / 2
            - ((points - mean) @ np.linalg.inv(covariance) * (points - mean)).sum(
                axis=1
            )
            / 2
            for weight, mean, covariance in zip(
                mixture.weights, mixture.means, mixture.covariances
            )
        ]
    )
    posterior = np.exp(
        log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
    )
    memberships_df = mixture.memberships(make_examples_df(spark, points))
    rows = collect_sorted_rows(
        memberships_df, "patient_id", "profile", "membership", "most_likely"
    )
    assert [row[2] for row in rows] == pytest.approx(
        posterior.ravel(), abs=1e-9
    ) and posterior[-1].max() == 1
    assert [row[3] for row in rows] == (posterior > 0.5).ravel().tolist()
