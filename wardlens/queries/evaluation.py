"""Risk score evaluation metrics, computed for the bedside shock index as a baseline for models."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import evaluation
from wardlens.operators.cohorts import label_records, build_positive_cohort
from wardlens.queries._inputs import load_grouped_records, load_observation_window
from wardlens.rules import ORIGINAL


def _load_shock_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compute_shock_index(load_observation_window(spark, data_dir))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the shock index as a predictor of septic shock."""
    return evaluation.compute_auc(_load_shock_index(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TPR, FPR and precision at each shock index value, for choosing an alert threshold."""
    return evaluation.compute_roc_curve(_load_shock_index(spark, data_dir))


def risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shock rate and cumulative share of cases captured per shock index decile, highest risk first."""
    return evaluation.compute_risk_deciles(_load_shock_index(spark, data_dir))


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the shock index ROC AUC from 200 patient-level bootstrap resamples."""
    return evaluation.bootstrap_auc(_load_shock_index(spark, data_dir))


def approx_reading_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate ROC AUC per concept, using individual readings as scores for septic shock.

    Readings are counted in quantile bins to avoid a sort. Each AUC is within 0.0025 of the exact value.
    """
    grouped_records = load_grouped_records(spark, data_dir)
    readings_df = grouped_records.readings.selectExpr(
        "patient_id", "concept", "value AS score"
    )
    return evaluation.compute_binned_auc(
        label_records(readings_df, build_positive_cohort(grouped_records, ORIGINAL)),
        ["concept"],
    )
