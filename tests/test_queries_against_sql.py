"""Compare every query that has a SQL equivalent with DuckDB, on both the sample and edge-case datasets."""

import pytest

from tests.support import assert_same_table, run_sql
from wardlens.queries import (
    cohorts,
    cohorts_sql,
    episodes,
    episodes_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    grouping,
    grouping_sql,
    loading,
    loading_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    stores,
    stores_sql,
    streams,
    streams_sql,
    studies,
    studies_sql,
)

QUERY_SQL_PAIRS = [
    (studies.extracts_to_patient_vectors, studies_sql.EXTRACT_PATIENT_FEATURES),
    (studies.feature_drift_report, studies_sql.FEATURE_DRIFT),
    (loading.load_code_lists, loading_sql.CODE_LISTS),
    (loading.load_extracts, loading_sql.EXTRACT_RECORDS),
    (loading.load_chart_extract, loading_sql.EXTRACT_CHART),
    (loading.load_lab_extract, loading_sql.EXTRACT_LABS),
    (loading.load_diagnosis_extract, loading_sql.EXTRACT_DIAGNOSES),
    (loading.extract_rejects, loading_sql.EXTRACT_REJECTS),
    (loading.raw_export_load, loading_sql.EXPORT_RECORDS),
    (loading.ingest_raw_chart, loading_sql.EXPORT_CHART),
    (loading.ingest_raw_lab, loading_sql.EXPORT_LABS),
    (loading.ingest_raw_diagnoses, loading_sql.EXPORT_DIAGNOSES),
    (loading.csv_as_table, loading_sql.EXPORT_COLUMN_PROFILE),
    (loading.raw_export_to_extracts, loading_sql.EXTRACTS_FROM_EXPORTS),
    (loading.export_csv, loading_sql.EXPORTED_CHART_ENTRIES),
    (grouping.filter_by_code_list, grouping_sql.LISTED_READINGS),
    (grouping.select_diagnoses, grouping_sql.SELECTED_DIAGNOSES),
    (grouping.group_diagnoses, grouping_sql.GROUPED_DIAGNOSES),
    (grouping.group_chart_events, grouping_sql.CHART_READINGS),
    (grouping.group_lab_results, grouping_sql.LAB_READINGS),
    (grouping.lab_observations, grouping_sql.LAB_OBSERVATIONS),
    (cohorts.all_patients, cohorts_sql.ALL_PATIENTS),
    (cohorts.patients_with_code, cohorts_sql.CODED_PATIENTS),
    (cohorts.restrict_to_cohort, cohorts_sql.SEVERE_SEPSIS_PRESSURES),
    (cohorts.label_patients, cohorts_sql.LABELS),
    (cohorts.positive_cohort, cohorts_sql.POSITIVES),
    (cohorts.negative_cohort, cohorts_sql.NEGATIVES),
    (cohorts.index_times, cohorts_sql.INDEX_TIMES),
    (cohorts.positive_index_time, cohorts_sql.POSITIVE_INDEX_TIMES),
    (cohorts.negative_index_time, cohorts_sql.NEGATIVE_INDEX_TIMES),
    (cohorts.corrected_cohort, cohorts_sql.CORRECTED_COHORT),
    (episodes.first_threshold_crossing, episodes_sql.FIRST_LOW_TIMES),
    (episodes.sustained_low_episode, episodes_sql.SUSTAINED_FLAGS),
    (episodes.hypotension_episodes, episodes_sql.EPISODES),
    (episodes.episode_rule_sweep, episodes_sql.EPISODE_RULE_SWEEP),
    (episodes.labs_at_episode_onset, episodes_sql.LABS_AT_ONSET),
    (features.observation_window, features_sql.OBSERVATION_WINDOW),
    (features.diagnosis_counts, features_sql.DIAGNOSIS_COUNTS),
    (features.lab_means, features_sql.LAB_MEANS),
    (features.chart_means, features_sql.CHART_MEANS),
    (features.feature_table, features_sql.FEATURE_TABLE),
    (features.corrected_feature_table, features_sql.CORRECTED_FEATURE_TABLE),
    (features.last_values_at_index, features_sql.LAST_VALUES),
    (features.window_sweep_features, features_sql.WINDOW_SWEEP),
    (features.rolling_window_means, features_sql.ROLLING_MEANS),
    (features.feature_dictionary, features_sql.FEATURE_DICTIONARY),
    (features.encode_features, features_sql.ENCODED_FEATURES),
    (features.build_vectors, features_sql.VECTOR_CELLS),
    (features.long_features_to_vectors, features_sql.CODE_FEATURES),
    (features.preview_vectors, features_sql.VECTOR_PREVIEW),
    (features.attach_labels, features_sql.EXAMPLE_SUMMARIES),
    (models.standardize_features, models_sql.STANDARDIZED_FEATURES),
    (evaluation.area_under_roc, evaluation_sql.SHOCK_INDEX_AUC),
    (evaluation.roc_curve, evaluation_sql.SHOCK_INDEX_ROC),
    (evaluation.risk_deciles, evaluation_sql.SHOCK_INDEX_DECILES),
    (reports.record_quality_report, reports_sql.RECORD_QUALITY),
    (reports.code_coverage_audit, reports_sql.CODE_COVERAGE),
    (reports.cohort_attrition, reports_sql.COHORT_ATTRITION),
    (reports.post_index_leakage, reports_sql.POST_INDEX_LEAKAGE),
    (reports.rule_correction_impact, reports_sql.RULE_CORRECTION_IMPACT),
    (reports.pre_index_trajectory, reports_sql.HOURLY_TRAJECTORY),
    (reports.feature_profile_by_label, reports_sql.FEATURE_PROFILES),
    (reports.feature_correlations, reports_sql.FEATURE_CORRELATIONS),
    (reports.single_feature_auc, reports_sql.SINGLE_FEATURE_AUC),
    (reports.comorbidity_pairs, reports_sql.COMORBIDITY_PAIRS),
    (reports.unmapped_diagnosis_screen, reports_sql.UNMAPPED_CODE_ODDS),
    (stores.concept_store_write, stores_sql.CONCEPT_MONTHS),
    (stores.feature_store_refresh, stores_sql.INCREMENTAL_FEATURES),
    (streams.stream_extract_ingest, streams_sql.INGESTED_READINGS),
    (streams.stream_hourly_vitals, streams_sql.HOURLY_VITALS),
    (streams.stream_window_means, streams_sql.WINDOW_MEANS),
    (streams.stream_index_times, streams_sql.CURRENT_INDEX_TIMES),
    (streams.stream_hypotension_alerts, streams_sql.HYPOTENSION_ALERTS),
    (streams.stream_labs_after_low_pressure, streams_sql.LABS_AFTER_LOW_PRESSURE),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_table(query(spark, data_dir).toArrow(), run_sql(sql, data_dir))
