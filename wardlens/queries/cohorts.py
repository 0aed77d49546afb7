"""Queries for the study population, labels and index times."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import cohorts
from wardlens.queries._inputs import (
    rename_to_subject_id,
    cohort,
    load_grouped_records,
    pressures,
)
from wardlens.rules import CORRECTED, ORIGINAL
from wardlens.sources.tables import DIAGNOSES


def all_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study population: patients with at least one reading or diagnosis mapped to a concept."""
    return rename_to_subject_id(
        cohorts.get_all_patients(load_grouped_records(spark, data_dir))
    )


def patients_with_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients diagnosed with septic shock or severe sepsis, one row per patient and code."""
    codes = [ORIGINAL.outcome_code, ORIGINAL.precursor_code]
    diagnosed_df = cohorts.find_patients_with_codes(
        DIAGNOSES.read(spark, data_dir), codes
    )
    return rename_to_subject_id(diagnosed_df, "code AS icd9_code", "subject_id")


def restrict_to_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all systolic blood pressure readings for the severe sepsis cohort (ICD-9 code 99592)."""
    severe_sepsis_df = cohorts.find_patients_with_codes(
        DIAGNOSES.read(spark, data_dir), [ORIGINAL.precursor_code]
    )
    readings_df = cohorts.restrict_to_cohort(
        pressures(spark, data_dir), severe_sepsis_df
    )
    return rename_to_subject_id(readings_df, "row_id", "subject_id", "ts", "value")


def label_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each patient in the study population: 1 if diagnosed with septic shock, otherwise 0."""
    return rename_to_subject_id(cohort(spark, data_dir), "subject_id", "label")


def positive_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with label 1."""
    return rename_to_subject_id(
        cohorts.build_positive_cohort(load_grouped_records(spark, data_dir), ORIGINAL)
    )


def negative_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study population excluding the positive cohort."""
    return rename_to_subject_id(
        cohorts.build_negative_cohort(load_grouped_records(spark, data_dir), ORIGINAL)
    )


def index_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index (prediction) time of each patient with at least one reading.

    For negative patients, this is the time of the last reading. For positive patients, it is 22 hours before the first
    hypotensive reading, or 22 hours before the last reading if none was hypotensive.
    """
    return rename_to_subject_id(
        cohort(spark, data_dir).where("last_ts IS NOT NULL"),
        "subject_id",
        "label",
        "index_ts",
    )


def positive_index_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive patients' index times: 22 hours before the first hypotensive reading (last reading if none)."""
    return index_times(spark, data_dir).where("label = 1").drop("label")


def negative_index_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative patients' index times: the timestamp of the last chart or lab reading."""
    return index_times(spark, data_dir).where("label = 0").drop("label")


def corrected_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels, label reasons and index times under the corrected rules, which also detect uncoded shock."""
    return rename_to_subject_id(
        cohort(spark, data_dir, CORRECTED), "subject_id", "label", "reason", "index_ts"
    )
