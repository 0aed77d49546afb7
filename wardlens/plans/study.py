"""Septic shock risk study pipeline: build labelled patient feature vectors, then train and evaluate a model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import named_exprs
from wardlens.functions.vectors import stored_indices
from wardlens.models.risk import RiskModel, fit_risk_model
from wardlens.models.validation import (
    HoldOutResult,
    compute_auc_by_variant,
    evaluate_holdout,
    score_by_variant,
    with_split,
)
from wardlens.operators.cohorts import build_cohort, materialize_cohort
from wardlens.operators.concepts import group_records
from wardlens.operators.features import build_features_by_lead, build_patient_features
from wardlens.operators.long_features import vectorize
from wardlens.operators.vectors import PatientFeatures, attach_labels
from wardlens.records import Records
from wardlens.rules import DEFAULT_SETTINGS, ORIGINAL, ModelSettings, StudyRules
from wardlens.runtime import (
    collect_bounded,
    materialize,
    run_concurrently,
    create_small_dataframe,
)
from wardlens.sources.extracts import ExtractPaths, load_extracts

# Maximum number of features that Spark ML supports when computing a covariance matrix.
MODEL_FEATURE_LIMIT = 65_535
SWEEP_SCHEMA = (
    "lead_hours int, patients bigint, positives bigint, feature_rows bigint, auc double"
)


@dataclass(frozen=True)
class PreparedStudy:
    """A study's prepared dataset: all patients with at least one feature, including ``label`` and ``index_ts``."""

    patients: PatientFeatures

    @property
    def dictionary(self) -> dict[str, int]:
        """Mapping from feature name to vector index."""
        return {name: index for index, name in enumerate(self.patients.names)}

    @property
    def dimension(self) -> int:
        return len(self.patients.names)

    @property
    def examples(self) -> DataFrame:
        """Labelled examples with columns ``patient_id``, ``label`` and ``features`` (a sparse vector)."""
        return self.patients.sparse().select("patient_id", "label", "features")

    def show_preview(self, num_patients: int = 2) -> None:
        self.patients.preview(num_patients).sparse().select(
            "patient_id", "features"
        ).show(truncate=False)


def derive_features(
    records: Records, rules: StudyRules, carry: Sequence[str] = ("label",)
) -> PatientFeatures:
    """Map codes to concepts, build the cohort and compute features, keeping the cohort columns listed in ``carry``."""
    grouped_records = group_records(records, rules)
    return build_patient_features(
        grouped_records, materialize_cohort(grouped_records, rules), rules, carry
    )


def prepare_study(records: Records, rules: StudyRules = ORIGINAL) -> PreparedStudy:
    """Compute a study's labelled feature vectors and feature dictionary."""
    return PreparedStudy(
        derive_features(records, rules, ("label", "index_ts")).stored()
    )


def train_and_evaluate(
    labels_df: DataFrame | None,
    vectors_df: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    names: Sequence[str] = (),
    fit_on_training_only: bool = False,
) -> HoldOutResult:
    """Train and evaluate a model on precomputed labels and dense or sparse vectors keyed by ``patient_id``.

    If ``labels_df`` is None, ``vectors_df`` must have a ``label`` column and already be materialized. ``names`` is
    required only if the model will later score features by name.
    """
    examples_df = (
        vectors_df
        if labels_df is None
        else materialize(attach_labels(vectors_df, labels_df))
    )
    return evaluate_holdout(
        examples_df.select("patient_id", "label", "features"),
        names,
        settings,
        fit_on_training_only,
    )


def run_study_on_long_features(
    feature_dfs: Sequence[DataFrame],
    labels_df: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> HoldOutResult:
    """Train and evaluate a model on long-format tables with columns ``patient_id``, ``feature`` and ``value``.

    All model stages are fitted on the training split. The model's ``names`` serve as its feature dictionary, and the
    scores include each patient's feature count. Raises ``ValueError`` if there are fewer features than
    ``settings.components``.
    """
    encoded = vectorize(*feature_dfs)
    examples_df = attach_labels(encoded.vectors, labels_df).withColumn(
        "features_present", F.size(stored_indices("features"))
    )
    return evaluate_holdout(
        materialize(examples_df),
        encoded.names(MODEL_FEATURE_LIMIT),
        settings,
        carry=["features_present"],
    )


def run_study_on_records(
    records: Records,
    rules: StudyRules = ORIGINAL,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> HoldOutResult:
    """Run the study end to end on typed records and print the test ROC AUC.

    Raises ``ValueError`` if there are fewer features than ``settings.components``.
    """
    patient_features = prepare_study(records, rules).patients
    result = evaluate_holdout(
        patient_features.dense(),
        patient_features.names,
        settings,
        rules.fit_on_training_only,
    )
    print(
        f"Test area under ROC: {'undefined' if result.auc is None else format(result.auc, '.4f')}"
    )
    return result


def run_study(
    spark: SparkSession,
    paths: ExtractPaths,
    rules: StudyRules = ORIGINAL,
    settings: ModelSettings = DEFAULT_SETTINGS,
    strict: bool = False,
    quarantine: str | None = None,
) -> HoldOutResult:
    """Run the study end to end on three extracts and two code lists. Pass ``CORRECTED`` to avoid data leakage.

    ``strict`` and ``quarantine`` control malformed line handling; see :func:`wardlens.sources.extracts.load_extracts`.
    """
    return run_study_on_records(
        load_extracts(spark, paths, strict, quarantine), rules, settings
    )


def sweep_lead_times(
    records: Records,
    rules: StudyRules,
    lead_times: Sequence[int],
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the study for each lead time (in hours) to measure how early the outcome can be predicted.

    Labels are computed once, and features for all lead times are computed in a single pass over the records. A
    separate model is then trained per lead time, using the same train/test split.
    """
    spark = records.chart.sparkSession
    grouped_records = group_records(records, rules)
    patient_features = build_features_by_lead(
        grouped_records, build_cohort(grouped_records, rules), rules, lead_times
    ).stored()
    examples_df = with_split(patient_features.dense(), settings)

    def fit_for_lead_time(lead_hours: int) -> RiskModel:
        lead_df = examples_df.where(f"lead_hours = {lead_hours}")
        reduction_df = None if rules.fit_on_training_only else lead_df
        return fit_risk_model(
            lead_df.where("split = 'train'"),
            patient_features.names,
            settings,
            reduction_df,
        )

    models = dict(
        zip(lead_times, run_concurrently(spark, fit_for_lead_time, lead_times))
    )
    scores_df = score_by_variant(
        examples_df.where("split = 'test'"), "lead_hours", models
    )
    auc_by_lead = compute_auc_by_variant(scores_df, "lead_hours", len(lead_times))
    counts_df = (
        patient_features.counted("present")
        .rows.groupBy("lead_hours")
        .agg(
            *named_exprs(
                patients="count(*)",
                positives="count_if(label = 1)",
                feature_rows="sum(present)",
            )
        )
    )
    rows = [
        (*row, auc_by_lead.get(row.lead_hours))
        for row in collect_bounded(counts_df, len(lead_times), "lead times")
    ]
    return create_small_dataframe(spark, sorted(rows), SWEEP_SCHEMA)
