"""Queries for observation windows, named features and patient feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import features, vectors
from wardlens.operators.long_features import vectorize
from wardlens.operators.trailing import compute_rolling_means
from wardlens.operators.vectors import PatientFeatures
from wardlens.queries._inputs import (
    rename_to_subject_id,
    load_chart_readings,
    load_grouped_diagnoses,
    load_lab_readings,
    load_labelled_features,
    load_observation_window,
    load_records_and_cohort,
    load_unlabelled_features,
)
from wardlens.rules import CORRECTED, ORIGINAL
from wardlens.runtime import create_small_dataframe
from wardlens.sources.tables import read_source_records

SWEPT_LEADS = (0, 6, 12, 22)
SWEPT_LOOKBACKS = (6, 30, 48)


def _explode_feature_vectors(patients: PatientFeatures) -> DataFrame:
    exploded_df = vectors.explode_vectors(
        vectors.with_active_indices(patients.sparse())
    )
    return rename_to_subject_id(
        exploded_df,
        "subject_id",
        "feature_id",
        "value",
        "array_contains(stored, feature_id) AS present",
    )


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart readings in the 30-hour lookback window ending at each patient's index time."""
    return rename_to_subject_id(
        load_observation_window(spark, data_dir),
        "row_id",
        "subject_id",
        "concept",
        "ts",
        "value",
        "index_ts",
    )


def diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses per patient and comorbidity group."""
    return rename_to_subject_id(
        features.count_diagnoses(load_grouped_diagnoses(spark, data_dir))
    )


def lab_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean result per patient and lab concept over the patient's full history."""
    return rename_to_subject_id(
        features.compute_concept_means(load_lab_readings(spark, data_dir))
    )


def chart_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and reading count per labelled patient and chart concept within the observation window."""
    return rename_to_subject_id(
        features.compute_concept_means(
            load_observation_window(spark, data_dir), ["label"]
        )
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnosis counts, lab means and windowed chart means, one row per patient and feature."""
    return rename_to_subject_id(
        load_unlabelled_features(spark, data_dir).long(),
        "subject_id",
        "feature",
        "value",
    )


def corrected_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled features, including urine output, without leakage from label codes or post-index lab results."""
    return rename_to_subject_id(
        load_labelled_features(spark, data_dir, CORRECTED).long(),
        "subject_id",
        "label",
        "feature",
        "value",
    )


def last_values_at_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each chart and lab concept as of the index time, with its age in hours."""
    grouped_records, cohort_lookup = load_records_and_cohort(spark, data_dir)
    return rename_to_subject_id(
        features.get_last_known_values(grouped_records.readings, cohort_lookup)
    )


def window_sweep_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chart means for twelve combinations of lead time and lookback, for comparing study designs."""
    grouped_records, cohort_lookup = load_records_and_cohort(spark, data_dir)
    return rename_to_subject_id(
        features.sweep_windows(
            grouped_records.chart, cohort_lookup, SWEPT_LEADS, SWEPT_LOOKBACKS
        )
    )


def rolling_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-hour rolling chart means at each reading timestamp, for backtesting risk over a hospital stay."""
    return rename_to_subject_id(
        compute_rolling_means(
            load_chart_readings(spark, data_dir), ORIGINAL.lookback_hours
        )
    )


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vector index of each feature present in the data, along with the vector dimension."""
    feature_names = load_unlabelled_features(spark, data_dir).occurring_names()
    rows = [
        (name, index, len(feature_names)) for index, name in enumerate(feature_names)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, feature_id int, dimension int"
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table with feature names encoded as vector indices."""
    return rename_to_subject_id(
        load_unlabelled_features(spark, data_dir).stored().long(),
        "subject_id",
        "feature_id",
        "value",
    )


def build_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each patient's sparse vector and explode it to one row per index; ``present`` flags active entries."""
    return _explode_feature_vectors(load_unlabelled_features(spark, data_dir).stored())


def long_features_to_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse vectors with one feature per raw code, and decode them to long format via the feature dictionary."""
    _, cohort_lookup = load_records_and_cohort(spark, data_dir)
    encoded = vectorize(
        features.build_code_features(
            read_source_records(spark, data_dir), cohort_lookup, ORIGINAL.lookback_hours
        )
    )
    return rename_to_subject_id(
        encoded.long(), "*", f"{encoded.dimension} AS dimension"
    )


def preview_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the active vector entries of the two patients with the lowest IDs."""
    preview = load_unlabelled_features(spark, data_dir).stored().preview()
    return _explode_feature_vectors(preview).where("present").drop("present")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the labelled examples: each patient's label, active feature count and vector L2 norm."""
    examples_df = load_labelled_features(spark, data_dir).stored().sparse()
    arrays_df = vectors.vectors_to_arrays(vectors.with_active_indices(examples_df))
    norm_expr = (
        "sqrt(aggregate(point, 0D, (squares, value) -> squares + value * value))"
    )
    return rename_to_subject_id(
        arrays_df,
        "subject_id",
        "label",
        "size(stored) AS features_present",
        f"{norm_expr} AS vector_norm",
    )
