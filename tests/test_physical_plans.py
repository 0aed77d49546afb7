"""Tests for the physical plan properties that determine whether a query scales."""

import re
from collections import Counter

import pytest

from tests.support import at, make_records, get_executed_plan, session_settings
from wardlens.operators import joins, trailing
from wardlens.operators.cohorts import materialize_cohort
from wardlens.operators.concepts import group_records
from wardlens.operators.features import build_point_in_time_features
from wardlens.queries import cohorts, episodes, evaluation, features, grouping, loading
from wardlens.rules import ORIGINAL
from wardlens.sources.exports import split_csv_texts
from wardlens.sources.extracts import ExtractPaths, load_extracts
from wardlens.sources.tables import EXPORT_FILES


@pytest.fixture
def plan(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda query: get_executed_plan(query(spark, sample_dir))


def shuffle_keys(plan_text):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_text)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    scan = next(
        line
        for line in plan(episodes.first_threshold_crossing).splitlines()
        if "FileScan" in line
    )
    assert (
        "In(itemid, [220050,220179,455,51,6,6701])" in scan
        and "LessThan(valuenum,90.0)" in scan
    )
    assert (
        "ReadSchema: struct<subject_id:bigint,itemid:string,charttime:timestamp_ntz,valuenum:double>"
        in scan
    )


@pytest.mark.parametrize("query", [grouping.filter_by_code_list, loading.load_extracts])
def test_loading_avoids_shuffles_and_python_udfs(plan, query):
    assert not re.search("Exchange|Python|Arrow", plan(query))


def test_only_oversized_exports_are_shuffled_and_headers_skip_splitting(
    spark, sample_dir, plan
):
    parsing_plan = plan(loading.ingest_raw_chart)
    assert (
        not re.search("Python|Arrow", parsing_plan) and shuffle_keys(parsing_plan) == []
    )
    lines_df = split_csv_texts(EXPORT_FILES.read(spark, sample_dir))
    header_plan = get_executed_plan(lines_df.where("line IS NULL"))
    assert header_plan.count("FileScan") == 1 and "split(" not in header_plan


def test_loaded_extracts_are_not_reparsed(spark, sample_dir):
    records = load_extracts(spark, ExtractPaths.of_tables(sample_dir))
    assert not re.search(
        "split|RLIKE|_extract.parquet", get_executed_plan(records.stacked())
    )


def test_each_line_is_split_and_parsed_once(plan):
    parsing_plan = plan(loading.load_chart_extract)
    assert (parsing_plan.count("split("), parsing_plan.count("RLIKE")) == (1, 2)


def test_cohort_uses_one_shuffle(plan):
    assert shuffle_keys(plan(cohorts.index_times)) == ["patient_id"]


def test_small_cohort_join_does_not_shuffle_readings(plan):
    assert shuffle_keys(plan(features.observation_window)) == []


def test_large_cohort_join_uses_one_salted_shuffle_per_side(
    cluster_like, plan, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_RECORDS", 1_000)
    assert shuffle_keys(plan(features.observation_window)) == ["patient_id, salt"] * 2


def test_readings_are_sorted_within_time_blocks_only(plan):
    assert (
        shuffle_keys(plan(features.rolling_window_means))[0]
        == "patient_id, concept, block"
    )
    assert "patient_id" not in shuffle_keys(plan(episodes.hypotension_episodes))


@pytest.mark.parametrize("patients", [200, 800])
def test_point_in_time_partition_size_stays_bounded_as_cohort_grows(
    spark, monkeypatch, patients
):
    monkeypatch.setattr(trailing, "CELLS_PER_TASK", 5_000, raising=False)
    chart = [
        (patient_id, "211", at(hour), 80)
        for patient_id in range(patients)
        for hour in range(5)
    ]
    grouped_records = group_records(make_records(spark, chart), ORIGINAL)
    point_in_time_df = build_point_in_time_features(
        grouped_records, materialize_cohort(grouped_records, ORIGINAL), ORIGINAL
    ).rows
    partition_sizes = Counter(
        row.task
        for row in point_in_time_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).collect()
    )
    assert (
        partition_sizes.total() == len(chart) and max(partition_sizes.values()) <= 250
    )


def test_episode_flags_use_one_shuffle_after_computing_daily_runs(plan):
    patient_keys, day_keys, timestamp_keys = shuffle_keys(
        plan(episodes.sustained_low_episode)
    )
    assert (patient_keys, day_keys) == (
        "patient_id",
        "patient_id, day",
    ) and timestamp_keys.startswith("patient_id, ts")


def test_last_values_drop_older_readings_before_shuffle(plan):
    assert re.search("WindowGroupLimit .*Partial", plan(features.last_values_at_index))


def test_roc_curve_avoids_single_partition_exchange(plan):
    assert "SinglePartition" not in plan(evaluation.roc_curve)
