"""Incremental training of the risk model on newly labelled patients, with every model version saved."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from wardlens.models.descent import run_gradient_descent, compute_step_sizes
from wardlens.models.reduction import fit_reduction, fit_scaling
from wardlens.models.risk import RiskModel
from wardlens.models.saved import SavedModel
from wardlens.models.svm import compute_objective_and_gap, fit_svm
from wardlens.models.validation import compare_models, with_split
from wardlens.operators.vectors import PatientFeatures
from wardlens.plans.history import FeatureHistory, select_history_rows
from wardlens.records import Records, union_all
from wardlens.rules import CORRECTED, DEFAULT_SETTINGS, ModelSettings, StudyRules
from wardlens.runtime import materialize, create_small_dataframe
from wardlens.sinks.files import read_text, write_text
from wardlens.sinks.versions import VersionedFolder
from wardlens.streaming.job import StreamJob

REPORT_FILE = "report.json"
REPORT_SCHEMA = (
    "version int, train_patients bigint, train_positives bigint, test_patients bigint, examples_seen bigint, "
    "objective_before double, objective double, auc_before double, auc double"
)


@dataclass(frozen=True)
class UpdateSettings:
    """Hyperparameters for incremental model updates.

    Attributes:
        steps: Number of gradient descent steps per batch.
        trusted_patients: Number of patients at which the batch's feature means and the model's are weighted equally.
    """

    steps: int = 20
    trusted_patients: int = 20


@dataclass
class VersionReport:
    """Sample counts for a model version, with metrics for it and the previous version on the same batch of patients."""

    version: int
    train_patients: int
    train_positives: int
    test_patients: int
    examples_seen: int = 0
    objective_before: float | None = None
    objective: float | None = None
    auc_before: float | None = None
    auc: float | None = None


class ModelUpdates(StreamJob):
    """Trains on the labelled patients affected by each batch and publishes every model version to ``model_dir``.

    Stays are coded after discharge, so a patient is considered labelled once any diagnosis arrives. Patients are
    trained on again whenever they receive new records. The first version is a full fit, run as soon as both classes
    and enough features are available. It fixes the features, standard deviations and components for all versions, so
    the first batch should be a historical backfill. Later versions warm-start gradient descent from the previous
    weights and scale the update by the batch's fraction of all examples seen, so that a small batch cannot override
    earlier training. Patients in the test split are never used for training.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: StudyRules = CORRECTED,
        settings: ModelSettings = DEFAULT_SETTINGS,
        update_settings: UpdateSettings = UpdateSettings(),
    ) -> None:
        super().__init__(spark, root, rules)
        self.settings = settings
        self.updates = update_settings
        self.model_dir = f"{root}/models"
        self.models = VersionedFolder(spark, self.model_dir)
        self.history = FeatureHistory(
            spark, root, rules, labelled=("max", "kind = 'coded'")
        )

    def prepare(
        self, chart_df: DataFrame, labs_df: DataFrame, diagnoses_df: DataFrame
    ) -> DataFrame:
        coded_df = diagnoses_df.selectExpr("'coded' AS kind", "patient_id")
        return union_all(
            [
                select_history_rows(
                    Records(chart_df, labs_df, diagnoses_df), self.rules
                ),
                coded_df,
            ]
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.models.last:
            return
        self.history.append(batch_id, batch_df)
        patients = self._labelled_patients()
        counts = patients.rows.selectExpr(
            "count_if(split = 'train')",
            "count_if(split = 'train' AND label = 1)",
            "count_if(split = 'test')",
        ).first()
        report = VersionReport(1, *counts)
        train_set = patients.where("split = 'train'")
        current_model = (
            SavedModel.read(self.spark, self.models.current()).model
            if self.models.published
            else None
        )
        new_model = (
            self._continue(current_model, train_set, report)
            if current_model
            else self._begin(train_set, report)
        )
        if new_model is None:
            return

        test_df = patients.where("split = 'test'").aligned(new_model.names).dense()
        if current_model:
            report.auc_before, report.auc = compare_models(
                test_df, [current_model, new_model]
            )
        else:
            (report.auc,) = compare_models(test_df, [new_model])

        def write_version(version_dir: str) -> None:
            SavedModel(new_model, self.rules).write(self.spark, version_dir)
            write_text(
                self.spark, f"{version_dir}/{REPORT_FILE}", json.dumps(asdict(report))
            )

        self.models.publish(batch_id, batch_id, write_version)

    def read(self) -> DataFrame:
        """Return one report row per model version."""
        report_paths = [
            f"{self.models.path(version)}/{REPORT_FILE}"
            for version in self.models.published
        ]
        if not report_paths:
            return create_small_dataframe(self.spark, [], REPORT_SCHEMA)
        return (
            self.spark.read.schema(REPORT_SCHEMA).json(report_paths).orderBy("version")
        )

    def _labelled_patients(self) -> PatientFeatures:
        """Return the features and train/test split of labelled patients added or updated since the last version."""
        summaries_df = (
            self.history.touched()
            if self.models.published
            else self.history.summaries.read()
        )
        cohort = self.history.cohort(summaries_df)
        patients = self.history.features(
            summaries_df, replace(cohort, rows=cohort.rows.where("labelled")), ["label"]
        )
        return PatientFeatures(
            materialize(with_split(patients.rows, self.settings)), patients.names
        )

    def _begin(
        self, train_set: PatientFeatures, report: VersionReport
    ) -> RiskModel | None:
        """Fit the initial model, or return ``None`` if a class is missing or there are too few features."""
        feature_names = train_set.occurring_names()
        if (
            not 0 < report.train_positives < report.train_patients
            or len(feature_names) < self.settings.components
        ):
            return None
        vectors_df = train_set.aligned(feature_names).dense()
        reduction = fit_reduction(vectors_df, self.settings.components)
        svm = fit_svm(reduction.transform(vectors_df), self.settings)
        report.examples_seen, report.objective = report.train_patients, svm.objective
        return RiskModel.of(feature_names, reduction, svm.weights)

    def _continue(
        self, model: RiskModel, train_set: PatientFeatures, report: VersionReport
    ) -> RiskModel | None:
        """Return an incrementally updated model, or ``None`` if the batch has no training patients."""
        if not report.train_patients:
            return None
        prev_report = VersionReport(
            **json.loads(
                read_text(self.spark, f"{self.models.current()}/{REPORT_FILE}")
            )
        )
        report.version, report.examples_seen = (
            prev_report.version + 1,
            prev_report.examples_seen + report.train_patients,
        )
        step_sizes = compute_step_sizes(
            replace(self.settings, iterations=self.updates.steps),
            self.settings.iterations + 1,
        )
        batch_fraction = report.train_patients / report.examples_seen
        vectors_df = train_set.aligned(model.names).dense()
        # The SVM has no intercept, so it would fit any drift in the feature means as an implicit one. That lowers the
        # loss but ranks patients worse. Re-centre each batch, shrinking the correction for small batches.
        mean_drift = fit_scaling(vectors_df).means - model.means
        drift_weight = report.train_patients / (
            report.train_patients + self.updates.trusted_patients
        )
        projected_df = replace(
            model, means=model.means + drift_weight * mean_drift
        ).project(vectors_df)
        first_step, *_, last_step = run_gradient_descent(
            projected_df, model.weights, step_sizes, self.settings.regularization
        )
        weights = model.weights + batch_fraction * (last_step.weights - model.weights)
        report.objective_before = first_step.objective
        report.objective, _ = compute_objective_and_gap(
            projected_df, weights, self.settings.regularization
        )
        return replace(
            model, means=model.means + batch_fraction * mean_drift, weights=weights
        )
