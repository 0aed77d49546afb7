"""Train and save a model, then use it to batch score other patients."""

from pyspark.sql import DataFrame

from wardlens.models.risk import RiskModel, fit_risk_model
from wardlens.models.saved import SavedModel
from wardlens.plans.study import derive_features, prepare_study
from wardlens.records import Records
from wardlens.rules import CORRECTED, DEFAULT_SETTINGS, ModelSettings, StudyRules
from wardlens.sinks.versions import write_table


def fit_and_save(
    records: Records,
    model_dir: str,
    rules: StudyRules = CORRECTED,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> RiskModel:
    """Fit on all patients, and save the rules, feature names, scaling, components and weights in ``model_dir``."""
    patients = prepare_study(records, rules).patients
    model = fit_risk_model(patients.dense(), patients.names, settings)
    SavedModel(model, rules).save(records.chart.sparkSession, model_dir)
    return model


def score_records(records: Records, model_dir: str, scores_dir: str) -> DataFrame:
    """Score patients with at least one feature using the model in ``model_dir``, and write the result to ``scores_dir``.

    The model is not refitted, so no score depends on another patient. Returns the written table: ``patient_id``,
    ``label``, ``known_features`` and ``score``.
    """
    saved = SavedModel.load(records.chart.sparkSession, model_dir)
    return write_table(
        saved.model.score_by_name(derive_features(records, saved.rules)), scores_dir
    )
