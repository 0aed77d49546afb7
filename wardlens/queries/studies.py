"""End-to-end studies, from records or extracts to validated scores."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.models.validation import cross_validate, grid_search
from wardlens.operators.drift import compute_feature_drift
from wardlens.plans import study
from wardlens.plans.backtest import run_backtest
from wardlens.plans.scoring import fit_and_save, score_records
from wardlens.queries._inputs import (
    rename_to_subject_id,
    load_labelled_features,
    load_unlabelled_features,
)
from wardlens.records import Records
from wardlens.rules import CORRECTED, DEFAULT_SETTINGS, ModelSettings
from wardlens.runtime import resolve_output_dir
from wardlens.sources.extracts import ExtractPaths, load_extracts
from wardlens.sources.tables import read_source_records

GRID_COMPONENTS = (5, 10, 15)
GRID_REGULARIZATIONS = (0.01, 0.1, 1.0)
SWEEP_LEAD_HOURS = (0, 6, 12, 22, 36)


def _load_extract_records(
    spark: SparkSession, data_dir: str, quarantine: str | None
) -> Records:
    return load_extracts(spark, ExtractPaths.of_tables(data_dir), quarantine=quarantine)


def shock_risk_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each patient's shock risk score and the hold-out AUC from three extracts and two code lists."""
    return study.run_study(
        spark, ExtractPaths.of_tables(data_dir), quarantine=output
    ).report()


def shock_risk_study_by_descent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the shock risk study with the SVM fitted by 100 gradient descent steps and return a one-row summary."""
    paths = ExtractPaths.of_tables(data_dir)
    result = study.run_study(
        spark, paths, settings=ModelSettings(solver="descent"), quarantine=output
    )
    return result.report().selectExpr(
        "count(*) AS patients",
        "count_if(label = 1) AS positives",
        "count_if(split = 'test') AS test_patients",
        f"{len(result.model.names)} AS features",
        "max(auc) AS auc",
    )


def extracts_to_patient_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive each patient's label, index time and features from the extracts, and print two sample vectors."""
    prepared = study.prepare_study(_load_extract_records(spark, data_dir, output))
    prepared.show_preview()
    return prepared.patients.long().select(
        "patient_id", "label", "index_ts", "feature_id", "feature", "value"
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scaling, PCA and classification on the typed records' vectors; return all scores and the hold-out AUC."""
    features = load_labelled_features(spark, data_dir).stored()
    return rename_to_subject_id(
        study.train_and_evaluate(None, features.dense(), names=features.names).report()
    )


def shock_risk_study_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study under the corrected rules, which prevent label leakage and exclude test patients from fitting."""
    return rename_to_subject_id(
        study.run_study_on_records(
            read_source_records(spark, data_dir), CORRECTED
        ).report()
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model on the typed records, then load it to score the patients in the extracts."""
    root = resolve_output_dir(spark, output, "scoring")
    fit_and_save(read_source_records(spark, data_dir), f"{root}/model")
    return score_records(
        _load_extract_records(spark, data_dir, f"{root}/quarantine"),
        f"{root}/model",
        f"{root}/scores",
    )


def early_warning_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the saved model on the extracts and report warning lead time and alarm frequency per patient."""
    root = resolve_output_dir(spark, output, "backtest")
    fit_and_save(read_source_records(spark, data_dir), f"{root}/model")
    backtest = run_backtest(
        _load_extract_records(spark, data_dir, f"{root}/quarantine"),
        f"{root}/model",
        root,
    )
    detection_rate, false_alarm_rate = (
        "undefined" if rate is None else f"{rate:.1%}" for rate in backtest.shares()
    )
    print(
        f"Positives warned before onset: {detection_rate}. Negatives ever alarmed: {false_alarm_rate}."
    )
    return backtest.patients


def feature_drift_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure drift in each corrected feature between the training population and the patients in the extracts."""
    baseline_features = load_unlabelled_features(spark, data_dir, CORRECTED)
    new_features = study.derive_features(
        _load_extract_records(spark, data_dir, output), CORRECTED, carry=()
    )
    return compute_feature_drift(baseline_features.stored(), new_features.stored())


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the corrected study, producing an out-of-fold score for every patient."""
    features = load_labelled_features(spark, data_dir, CORRECTED).stored()
    return rename_to_subject_id(
        cross_validate(features.dense(), features.names, DEFAULT_SETTINGS)
    )


def svm_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corrected study's hold-out AUC for nine combinations of component count and regularization."""
    features = load_labelled_features(spark, data_dir, CORRECTED).stored()
    grid_results = grid_search(
        features.dense(),
        features.names,
        DEFAULT_SETTINGS,
        GRID_COMPONENTS,
        GRID_REGULARIZATIONS,
    )
    reg_percent_expr = "int(round(regularization * 100)) AS reg_percent"
    return grid_results.selectExpr(
        "components", reg_percent_expr, "patients", "test_patients", "auc", "best"
    )


def lead_time_auc_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corrected study's AUC at increasing lead times (earlier index times for positive patients)."""
    return study.sweep_lead_times(
        read_source_records(spark, data_dir), CORRECTED, SWEEP_LEAD_HOURS
    )
