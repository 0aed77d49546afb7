"""Compare the modelling queries on the edge-case dataset with NumPy references, using features computed by DuckDB."""

from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from tests import plain_models as plain
from tests.support import assert_same_table, pairwise_auc, run_sql, session_settings
from wardlens.models import validation
from wardlens.models.saved import SavedModel
from wardlens.queries import models, stores, streams, studies
from wardlens.queries.cohorts_sql import CORRECTED_COHORT, INDEX_TIME, LABELS
from wardlens.queries.features_sql import (
    CORRECTED_FEATURE_TABLE,
    DIAGNOSIS_COUNTS,
    FEATURE_TABLE,
    LAST_VALUES,
)
from wardlens.queries.grouping_sql import CHART_READINGS_WITH_URINE, LAB_READINGS
from wardlens.queries.studies_sql import EXTRACT_PATIENT_FEATURES, EXTRACTS_AS_TABLES
from wardlens.sinks.versions import read_table
from wardlens.sources.tables import RECORD_TABLES


def load_cohort(sql, data_dir):
    return plain.Cohort.of(run_sql(sql, data_dir).to_pandas())


@pytest.fixture(scope="module")
def run(spark, ward_dir):
    """Return a function that runs a query and sorts its result by the given columns (default: the first column)."""

    def run_query(query, *sort_columns):
        result = query(spark, ward_dir).toArrow().to_pandas()
        return result.sort_values(
            list(sort_columns or result.columns[:1]), ignore_index=True
        )

    return run_query


@pytest.fixture(scope="module")
def original(ward_dir):
    return load_cohort(
        f"SELECT * FROM ({FEATURE_TABLE}) JOIN ({LABELS}) USING (subject_id)", ward_dir
    )


@pytest.fixture(scope="module")
def corrected(ward_dir):
    return load_cohort(CORRECTED_FEATURE_TABLE, ward_dir)


@pytest.fixture(scope="module")
def projected(original):
    return plain.project(original.points, original.points)


@pytest.fixture(scope="module")
def corrected_study(run):
    return run(studies.shock_risk_study_corrected)


@pytest.fixture(scope="module")
def extract_study(run):
    return run(studies.shock_risk_study)


@pytest.fixture(scope="module")
def split(run):
    return run(models.train_test_split)


def assert_holdout_result(result, cohort, fit_on_training_only):
    train_mask = (result["split"] == "train").to_numpy()
    assert result.iloc[:, 0].tolist() == cohort.table.index.tolist()
    assert result["label"].tolist() == cohort.labels.tolist()
    points = plain.project(
        cohort.points,
        cohort.points[train_mask] if fit_on_training_only else cohort.points,
    )
    plain.assert_svm_scores(
        result["score"], points, points[train_mask], cohort.labels[train_mask]
    )
    assert_allclose(
        result["auc"],
        pairwise_auc(result["score"][~train_mask], cohort.labels[~train_mask]),
    )


def holdout_auc(cohort, train_mask):
    points = plain.project(cohort.points, cohort.points[train_mask])
    weights = plain.solve_svm_dual(points[train_mask], cohort.labels[train_mask])
    return pairwise_auc(points[~train_mask] @ weights, cohort.labels[~train_mask])


def test_pca_fit(run, original):
    result = run(models.pca_fit, "component", "feature")
    eigenvalues, loadings = plain.components(original.points)
    assert result["feature"].tolist() == original.table.columns.tolist() * 10
    assert_allclose(result["loading"], loadings.T.ravel(), atol=1e-8)
    assert_allclose(result["variance"], eigenvalues[:10].repeat(len(eigenvalues)))
    assert_allclose(result["variance_share"], result["variance"] / eigenvalues.sum())


def test_pca_project(run, original, projected):
    result = run(models.pca_project, "subject_id", "component")
    assert result["label"].tolist() == original.labels.repeat(10).tolist()
    assert_allclose(result["value"], projected.ravel(), atol=1e-8)


def test_train_test_split(split, original):
    assert split["subject_id"].tolist() == original.table.index.tolist()
    for subset in (split, split[split["label"] == 1], split[: len(split) // 2]):
        assert abs(
            (subset["split"] == "train").sum() - 0.6 * len(subset)
        ) <= 2 * np.sqrt(len(subset))


def test_svm_train_and_score(run, original, projected):
    fit_result = run(models.svm_train)
    scores = run(models.svm_score)
    assert_allclose(
        fit_result["objective"],
        plain.objective(projected, original.labels, fit_result["weight"].to_numpy()),
    )
    assert_allclose(scores["score"], projected @ fit_result["weight"], atol=1e-6)
    plain.assert_svm_scores(scores["score"], projected, projected, original.labels)
    ranked_scores = scores.sort_values(["score", "subject_id"], ascending=[False, True])
    assert ranked_scores["risk_rank"].tolist() == list(range(1, len(scores) + 1))


def test_svm_descent_trace(run, original, projected):
    result = run(models.svm_descent_trace, "iteration", "component")
    trace = plain.run_gradient_descent(projected, original.labels)
    assert_allclose(result["weight"], trace.ravel(), atol=1e-8)
    assert_allclose(
        result["objective"][::10],
        [plain.objective(projected, original.labels, weights) for weights in trace],
    )


def test_feature_risk_weights(run, original, projected):
    result = run(models.feature_risk_weights)
    weights = (
        plain.components(original.points)[1]
        @ plain.run_gradient_descent(projected, original.labels)[-1]
    )
    assert_allclose(result["weight"], weights, atol=1e-8)
    assert_allclose(
        result["weight_per_unit"],
        weights / original.points.std(axis=0, ddof=1),
        atol=1e-8,
    )


def test_logistic_risk_model_converges_to_zero_gradient(run, corrected):
    result = run(models.logistic_risk_model).set_index("term")
    coefficients = result["coefficient"][corrected.table.columns].to_numpy()
    scaled = plain.standardize(corrected.points, corrected.points)
    residuals = (
        1 / (1 + np.exp(-scaled @ coefficients - result["coefficient"]["intercept"]))
        - corrected.labels
    )
    assert_allclose(
        [residuals.mean(), *(residuals @ scaled / len(residuals) + 0.1 * coefficients)],
        0,
        atol=1e-5,
    )
    assert_allclose(result["odds_ratio"], np.exp(result["coefficient"]))


def test_patient_clusters_are_compact_and_deterministic(spark, run, projected):
    result = run(models.patient_clusters)
    assert result["cluster"].unique().tolist() == [1, 2, 3, 4]
    assignments = result["cluster"].to_numpy() - 1
    centroids = np.array(
        [projected[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(projected[:, None] - centroids, axis=2)
    assert_allclose(
        result["distance"],
        distances[np.arange(len(assignments)), assignments],
        atol=1e-8,
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.99
    assert (result["distance"] ** 2).sum() <= 0.85 * (projected**2).sum()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert run(models.patient_clusters)["cluster"].equals(result["cluster"])


def test_mixture_memberships_are_probabilities_of_distinct_profiles(run, projected):
    result = run(models.patient_mixture_model, "subject_id", "profile")
    memberships = result["membership"].to_numpy().reshape(len(projected), 4)
    assert_allclose(memberships.sum(axis=1), 1)
    assert memberships.min() >= 0
    assert (
        result["profile"][result["most_likely"]].tolist()
        == (memberships.argmax(axis=1) + 1).tolist()
    )

    def compute_gaussian_density(weights):
        covariance = np.cov(projected.T, aweights=weights, ddof=0) + 1e-6 * np.eye(10)
        deviations = projected - np.average(projected, axis=0, weights=weights)
        return np.exp(
            -0.5 * (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)
        ) / np.sqrt(np.linalg.det(covariance))

    weighted_densities = np.column_stack(
        [
            weights.mean() * compute_gaussian_density(weights)
            for weights in memberships.T
        ]
    )
    assert (
        np.log(weighted_densities.sum(axis=1)).mean()
        > np.log(compute_gaussian_density(np.ones(len(projected)))).mean() + 1
    )
    assert (
        weighted_densities.argmax(axis=1) == memberships.argmax(axis=1)
    ).mean() > 0.95


def test_shock_risk_study(extract_study, ward_dir):
    assert_holdout_result(
        extract_study,
        load_cohort(EXTRACT_PATIENT_FEATURES, ward_dir),
        fit_on_training_only=False,
    )
    assert {"7", "07"} <= set(extract_study["patient_id"]) and extract_study["auc"][
        0
    ] > 0.9


def test_shock_risk_study_by_descent(run, extract_study, ward_dir):
    cohort = load_cohort(EXTRACT_PATIENT_FEATURES, ward_dir)
    train_mask = (extract_study["split"] == "train").to_numpy()
    points = plain.project(cohort.points, cohort.points)
    auc = pairwise_auc(
        points[~train_mask]
        @ plain.run_gradient_descent(points[train_mask], cohort.labels[train_mask])[-1],
        cohort.labels[~train_mask],
    )
    expected = [
        len(points),
        cohort.labels.sum(),
        (~train_mask).sum(),
        cohort.table.shape[1],
        auc,
    ]
    assert_allclose(run(studies.shock_risk_study_by_descent).to_numpy(), [expected])


def test_train_and_evaluate(run, original, split):
    result = run(studies.train_and_evaluate)
    assert_holdout_result(result, original, fit_on_training_only=False)
    assert result["split"].equals(split["split"]) and result["auc"][0] > 0.9


def test_shock_risk_study_corrected(corrected_study, corrected):
    assert_holdout_result(corrected_study, corrected, fit_on_training_only=True)
    assert corrected_study["auc"][0] > 0.65


def test_cross_validated_auc(run, corrected):
    result = run(studies.cross_validated_auc)
    assert sorted(result["fold"].unique()) == [1, 2, 3, 4, 5]
    for fold, fold_rows in result.groupby("fold"):
        train_mask = (result["fold"] != fold).to_numpy()
        points = plain.project(corrected.points, corrected.points[train_mask])
        plain.assert_svm_scores(
            fold_rows["score"],
            points[~train_mask],
            points[train_mask],
            corrected.labels[train_mask],
        )
        assert_allclose(
            fold_rows["fold_auc"], pairwise_auc(fold_rows["score"], fold_rows["label"])
        )


def test_svm_grid_search(run, corrected, corrected_study):
    with patch.object(
        validation, "compare_models", wraps=validation.compare_models
    ) as compare_models_spy:
        result = run(studies.svm_grid_search, "components", "reg_percent")
    train_mask = (corrected_study["split"] == "train").to_numpy()
    assert list(zip(result["components"], result["reg_percent"])) == list(
        product((5, 10, 15), (1, 10, 100))
    )
    for row, model in zip(
        result.itertuples(), compare_models_spy.call_args.args[1], strict=True
    ):
        points = plain.project(
            corrected.points, corrected.points[train_mask], row.components
        )
        train_data = (points[train_mask], corrected.labels[train_mask])
        reg_param = row.reg_percent / 100
        min_objective = plain.objective(
            *train_data, plain.solve_svm_dual(*train_data, reg_param), reg_param
        )
        assert (
            plain.objective(*train_data, model.weights, reg_param)
            <= 1.005 * min_objective
        )
        assert row.auc == pytest.approx(
            pairwise_auc(
                points[~train_mask] @ model.weights, corrected.labels[~train_mask]
            )
        )
    assert result["auc"][4] == pytest.approx(corrected_study["auc"][0], abs=0.01)
    assert set(zip(result["patients"], result["test_patients"])) == {
        (len(train_mask), (~train_mask).sum())
    }
    ranked_candidates = result.sort_values(
        ["auc", "components", "reg_percent"], ascending=[False, True, False]
    )
    assert ranked_candidates["best"].tolist() == [True] + [False] * 8


def test_lead_time_auc_sweep(run, split, corrected_study, ward_dir):
    result = run(studies.lead_time_auc_sweep)
    train_ids = {
        patient_id
        for df in (split, corrected_study)
        for patient_id in df["subject_id"][df["split"] == "train"]
    }
    assert result["lead_hours"].tolist() == [0, 6, 12, 22, 36]
    for row in result.itertuples():
        cohort = load_cohort(
            CORRECTED_FEATURE_TABLE.replace("22 HOUR", f"{row.lead_hours} HOUR"),
            ward_dir,
        )
        assert (row.patients, row.positives) == (
            len(cohort.labels),
            cohort.labels.sum(),
        )
        assert row.feature_rows == cohort.table.count().sum()
        assert row.auc == pytest.approx(
            holdout_auc(cohort, cohort.table.index.isin(train_ids)), abs=0.01
        )


def assert_scored_by_corrected_model(scores, scoring_cohort, train_cohort):
    aligned_features = (
        scoring_cohort.table.reindex(columns=train_cohort.table.columns)
        .fillna(0)
        .to_numpy()
    )
    train_points = plain.project(train_cohort.points, train_cohort.points)
    plain.assert_svm_scores(
        scores,
        plain.project(aligned_features, train_cohort.points),
        train_points,
        train_cohort.labels,
    )


def test_score_with_saved_model(run, corrected, ward_dir):
    scoring_cohort = load_cohort(
        f"{EXTRACTS_AS_TABLES} SELECT * FROM ({CORRECTED_FEATURE_TABLE})", ward_dir
    )
    result = run(studies.score_with_saved_model)
    assert result["patient_id"].tolist() == scoring_cohort.table.index.tolist()
    assert result["label"].tolist() == scoring_cohort.labels.tolist()
    assert (
        result["known_features"].tolist()
        == scoring_cohort.table.filter(corrected.table.columns).count(axis=1).tolist()
    )
    assert_scored_by_corrected_model(result["score"], scoring_cohort, corrected)


def test_stream_risk_scores(run, corrected, ward_dir):
    readings_sql = f"{CHART_READINGS_WITH_URINE} UNION ALL {LAB_READINGS}"
    latest_timestamps = run_sql(
        f"SELECT subject_id, max(ts) AS as_of_ts FROM ({readings_sql}) GROUP BY 1 ORDER BY 1",
        ward_dir,
    )
    current_features_sql = CORRECTED_FEATURE_TABLE.replace(INDEX_TIME, "max(ts)")
    scoring_cohort = load_cohort(
        f"SELECT * FROM ({current_features_sql}) SEMI JOIN ({readings_sql}) USING (subject_id)",
        ward_dir,
    )
    result = run(streams.stream_risk_scores)
    assert result[["subject_id", "as_of_ts"]].equals(latest_timestamps.to_pandas())
    assert (
        result["features_present"].tolist()
        == scoring_cohort.table.count(axis=1).tolist()
    )
    assert_scored_by_corrected_model(result["score"], scoring_cohort, corrected)


@pytest.fixture(scope="module")
def model_versions(run):
    return run(streams.stream_model_update)


def test_stream_model_update_trains_on_every_batch(model_versions):
    result = model_versions
    assert result["version"].tolist() == [1, 2, 3]
    assert result["examples_seen"].equals(result["train_patients"].cumsum())
    assert (result["objective"][1:] < result["objective_before"][1:]).all()
    assert result["auc"].iloc[-1] > 0.65


@pytest.mark.parametrize("files", [4, 7])
def test_model_versions_are_independent_of_file_layout(
    spark, model_versions, ward_dir, tmp_path, files
):
    for table in RECORD_TABLES:
        rows = pq.read_table(table.path(ward_dir))
        table_dir = tmp_path / f"{table.name}.parquet"
        table_dir.mkdir()
        for file_index in range(files):
            pq.write_table(
                rows.take(np.arange(file_index, len(rows), files)),
                table_dir / f"{file_index}.parquet",
            )
    assert_allclose(
        streams.stream_model_update(spark, str(tmp_path)).toPandas(),
        model_versions,
        rtol=1e-7,
    )


def test_feature_store_to_model(run, ward_dir):
    features_sql = f"""
        SELECT * FROM ({FEATURE_TABLE}) WHERE feature NOT IN ('78552', '99592')
        UNION ALL SELECT subject_id, 'last_' || concept, value FROM ({LAST_VALUES})
    """
    cohort = load_cohort(
        f"SELECT * FROM ({features_sql}) JOIN ({LABELS}) USING (subject_id)", ward_dir
    )
    result = run(stores.feature_store_to_model)
    assert_holdout_result(result, cohort, fit_on_training_only=True)
    assert result["features_present"].tolist() == cohort.table.count(axis=1).tolist()
    assert set(result["dimension"]) == {cohort.table.shape[1]}


def test_early_warning_backtest_matches_point_in_time_scoring(
    spark, ward_dir, tmp_path, capsys
):
    result = studies.early_warning_backtest(spark, ward_dir, str(tmp_path)).toArrow()
    model = SavedModel.load(spark, f"{tmp_path}/model").model
    weights_sql = ", ".join(
        f"('{name}', {weight:.17e})"
        for name, weight in zip(model.names, model.weights_per_unit)
    )
    expected = run_sql(
        f"""{EXTRACTS_AS_TABLES}, readings AS MATERIALIZED (
            SELECT *, true AS windowed FROM ({CHART_READINGS_WITH_URINE})
            UNION ALL SELECT *, false FROM ({LAB_READINGS})
        ), times AS (SELECT DISTINCT subject_id, ts AS moment FROM readings), cells AS (
            SELECT subject_id, moment, concept AS feature, avg(value) AS value
            FROM times JOIN readings USING (subject_id)
            WHERE ts <= moment AND (NOT windowed OR ts >= moment - INTERVAL 30 HOUR) GROUP BY ALL
            UNION ALL SELECT subject_id, moment, feature, value FROM times JOIN ({DIAGNOSIS_COUNTS}) USING (subject_id)
        ), scores AS (
            SELECT subject_id, moment, sum(value * weight) - ({model.weights_per_unit @ model.means:.17e}) AS score
            FROM cells JOIN (VALUES {weights_sql}) AS model(feature, weight) USING (feature) GROUP BY ALL
        ), onsets AS (SELECT *, if(label = 1, index_ts + INTERVAL 22 HOUR, NULL) AS onset_ts FROM ({CORRECTED_COHORT}))
        SELECT subject_id AS patient_id, label, count(*) AS moments, count(*) FILTER (score > 0) AS alarms,
               min(moment) FILTER (score > 0) AS first_alarm_ts, onset_ts,
               epoch_us(onset_ts - first_alarm_ts) / 3600e6 AS warning_hours,
               max(score) FILTER (label = 0 OR moment < onset_ts) AS peak_score, arg_max(score, moment) AS last_score
        FROM scores JOIN onsets USING (subject_id) GROUP BY subject_id, label, onset_ts""",
        ward_dir,
    )
    assert_same_table(result, expected)
    expected_df = expected.to_pandas()
    assert (
        read_table(spark, f"{tmp_path}/scores").count() == expected_df["moments"].sum()
    )
    early_warning_rate = (expected_df.query("label == 1")["warning_hours"] > 0).mean()
    false_alarm_rate = (expected_df.query("label == 0")["alarms"] > 0).mean()
    assert (
        f"before onset: {early_warning_rate:.1%}. Negatives ever alarmed: {false_alarm_rate:.1%}."
        in capsys.readouterr().out
    )
