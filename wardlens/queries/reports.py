"""Reports on data quality, study design and derived features."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import audits, diagnoses, profiles, sketches
from wardlens.operators.features import (
    compute_hourly_trajectory,
    filter_to_observation_window,
)
from wardlens.queries._inputs import (
    load_all_readings,
    load_allow_list,
    cohort,
    load_grouped_diagnoses,
    load_labelled_features,
    load_observation_window,
    load_records_and_cohort,
    load_unlabelled_features,
)
from wardlens.records import union_all
from wardlens.rules import CORRECTED, ORIGINAL
from wardlens.sources.tables import (
    CHART_EVENTS,
    DIAGNOSES,
    LAB_EVENTS,
    read_source_records,
)

EVENT_TABLES = {"chart": CHART_EVENTS, "lab": LAB_EVENTS}
CONCEPTS = {"chart": ORIGINAL.chart_concepts, "lab": ORIGINAL.lab_concepts}


def _union_by_kind(reports: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        report.selectExpr(f"'{kind}' AS kind", "*") for kind, report in reports.items()
    )


def record_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate, conflicting and late-arriving chart and lab records."""
    return _union_by_kind(
        {
            kind: audits.audit_record_quality(table.read(spark, data_dir))
            for kind, table in EVENT_TABLES.items()
        }
    )


def code_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check allow-lists and concept rules against the data for items that are used, dropped or listed but absent."""
    return _union_by_kind(
        {
            kind: audits.audit_code_coverage(
                table.read(spark, data_dir),
                load_allow_list(spark, data_dir, kind),
                CONCEPTS[kind],
            )
            for kind, table in EVENT_TABLES.items()
        }
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients and shock cases at each cohort stage: recorded, mapped, indexed and observed."""
    grouped, study_cohort = load_records_and_cohort(spark, data_dir)
    window_readings = filter_to_observation_window(
        grouped.chart, study_cohort, ORIGINAL.lookback_hours
    )
    return audits.cohort_attrition(
        read_source_records(spark, data_dir), study_cohort.rows, window_readings
    )


def post_index_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data leakage: count lab results after the index time and compute how much they shift the means."""
    grouped, study_cohort = load_records_and_cohort(spark, data_dir)
    return audits.audit_post_index_leakage(grouped.labs, study_cohort)


def rule_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature under the original and corrected rules."""
    original_df, corrected_df = (
        load_unlabelled_features(spark, data_dir, rules).long()
        for rules in (ORIGINAL, CORRECTED)
    )
    return audits.compare_feature_tables(original_df, corrected_df)


def pre_index_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly vital sign means by label, leading up to the index time."""
    return compute_hourly_trajectory(load_observation_window(spark, data_dir))


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's missing rate and value distribution by label."""
    return profiles.profile_by_label(load_labelled_features(spark, data_dir).stored())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and the label, to identify redundant features."""
    return profiles.compute_feature_correlations(
        load_labelled_features(spark, data_dir).stored()
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC for predicting shock, to detect label leakage."""
    return profiles.compute_univariate_auc(
        load_labelled_features(spark, data_dir).stored()
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients and shock cases for each pair of co-occurring diagnosis groups."""
    return diagnoses.count_comorbidity_pairs(
        load_grouped_diagnoses(spark, data_dir), ORIGINAL
    )


def unmapped_diagnosis_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shock odds ratio for each diagnosis code not mapped by the grouping rules."""
    odds_ratios = diagnoses.screen_unmapped_codes(
        DIAGNOSES.read(spark, data_dir), cohort(spark, data_dir), ORIGINAL
    )
    return odds_ratios.withColumnRenamed("code", "icd9_code")


def approx_concept_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each vital sign and lab, for setting thresholds and detecting implausible values."""
    return sketches.estimate_concept_quantiles(load_all_readings(spark, data_dir))


def approx_patients_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per chart item, by quarter and overall, to show when codes fall out of use."""
    return sketches.estimate_patients_per_item(
        CHART_EVENTS.read(spark, data_dir)
    ).withColumnRenamed("code", "itemid")
