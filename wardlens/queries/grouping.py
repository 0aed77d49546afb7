"""Queries that filter records by code and map codes to clinical concepts."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.concepts import (
    is_valid_reading,
    filter_by_allow_list,
    filter_by_code_groups,
)
from wardlens.queries._inputs import (
    load_allow_list,
    rename_to_subject_id,
    load_chart_readings,
    load_grouped_diagnoses,
    load_lab_readings,
)
from wardlens.records import union_all
from wardlens.rules import ORIGINAL
from wardlens.sources.tables import CHART_EVENTS, DIAGNOSES, LAB_EVENTS


def filter_by_code_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the typed chart and lab tables by their allow-lists, keeping rows with a timestamp and a finite value."""
    allowed_df = union_all(
        filter_by_allow_list(
            table.read(spark, data_dir), load_allow_list(spark, data_dir, kind)
        ).selectExpr(f"'{kind}' AS kind", "*")
        for kind, table in (("chart", CHART_EVENTS), ("lab", LAB_EVENTS))
    )
    return rename_to_subject_id(
        allowed_df.where(is_valid_reading()),
        "kind",
        "row_id",
        "subject_id",
        "code AS itemid",
        "ts",
        "value",
    )


def select_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sepsis and comorbidity diagnoses with their original ICD-9 codes."""
    diagnoses_df = filter_by_code_groups(
        DIAGNOSES.read(spark, data_dir), ORIGINAL.diagnosis_groups
    )
    return rename_to_subject_id(
        diagnoses_df, "row_id", "subject_id", "code AS icd9_code"
    )


def group_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each diagnosis to the first matching comorbidity group, dropping unmatched diagnoses."""
    return rename_to_subject_id(
        load_grouped_diagnoses(spark, data_dir),
        "row_id",
        "subject_id",
        "concept AS diagnosis_group",
    )


def group_chart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart readings for systolic pressure, respiratory rate, heart rate, WBC count and potassium."""
    return rename_to_subject_id(
        load_chart_readings(spark, data_dir),
        "row_id",
        "subject_id",
        "concept",
        "ts",
        "value",
    )


def group_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab results for bicarbonate, blood urea nitrogen and creatinine."""
    return rename_to_subject_id(
        load_lab_readings(spark, data_dir),
        "row_id",
        "subject_id",
        "concept",
        "ts",
        "value",
    )


def lab_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs to the lab means: all results mapped to a concept, with no timestamps or time filter."""
    return rename_to_subject_id(
        load_lab_readings(spark, data_dir), "subject_id", "concept AS feature", "value"
    )
