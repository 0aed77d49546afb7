"""Input loaders shared by the query modules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.cohorts import build_cohort, materialize_cohort
from wardlens.operators.concepts import (
    group_codes,
    group_readings,
    group_records,
    filter_pressure_readings,
)
from wardlens.operators.features import filter_to_observation_window
from wardlens.operators.joins import Lookup
from wardlens.operators.vectors import PatientFeatures
from wardlens.plans.study import derive_features
from wardlens.records import Records, union_all
from wardlens.rules import ORIGINAL, StudyRules
from wardlens.sources.code_lists import read_code_list
from wardlens.sources.tables import (
    CHART_EVENTS,
    CODE_LISTS,
    DIAGNOSES,
    LAB_EVENTS,
    read_source_records,
)

# Cutoffs that incremental jobs use to split records into batches by storage time.
DELIVERY_CUTOFFS = (datetime(2102, 7, 1), datetime(2102, 10, 1))


def rename_to_subject_id(df: DataFrame, *select_exprs: str) -> DataFrame:
    """Rename ``patient_id`` to ``subject_id`` to match the typed tables, then apply ``select_exprs`` if given."""
    renamed_df = df.withColumnRenamed("patient_id", "subject_id")
    return renamed_df.selectExpr(*select_exprs) if select_exprs else renamed_df


def load_allow_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    return read_code_list(spark, CODE_LISTS.path(data_dir), list_name)


def load_chart_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_readings(CHART_EVENTS.read(spark, data_dir), ORIGINAL.chart_concepts)


def load_lab_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_readings(LAB_EVENTS.read(spark, data_dir), ORIGINAL.lab_concepts)


def load_all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        [load_chart_readings(spark, data_dir), load_lab_readings(spark, data_dir)]
    )


def pressures(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_pressure_readings(load_chart_readings(spark, data_dir), ORIGINAL)


def load_grouped_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_codes(DIAGNOSES.read(spark, data_dir), ORIGINAL.diagnosis_groups)


def load_grouped_records(
    spark: SparkSession, data_dir: str, rules: StudyRules = ORIGINAL
) -> Records:
    return group_records(read_source_records(spark, data_dir), rules)


def load_records_and_cohort(
    spark: SparkSession, data_dir: str
) -> tuple[Records, Lookup]:
    grouped_records = load_grouped_records(spark, data_dir)
    return grouped_records, materialize_cohort(grouped_records, ORIGINAL)


def cohort(
    spark: SparkSession, data_dir: str, rules: StudyRules = ORIGINAL
) -> DataFrame:
    return build_cohort(load_grouped_records(spark, data_dir, rules), rules)


def load_observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    grouped_records, cohort_lookup = load_records_and_cohort(spark, data_dir)
    return filter_to_observation_window(
        grouped_records.chart, cohort_lookup, ORIGINAL.lookback_hours
    )


def load_unlabelled_features(
    spark: SparkSession, data_dir: str, rules: StudyRules = ORIGINAL
) -> PatientFeatures:
    return derive_features(read_source_records(spark, data_dir), rules, carry=())


def load_labelled_features(
    spark: SparkSession, data_dir: str, rules: StudyRules = ORIGINAL
) -> PatientFeatures:
    return derive_features(read_source_records(spark, data_dir), rules)
