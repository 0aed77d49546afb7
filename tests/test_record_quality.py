"""Tests for the record quality report: counts on edge-case rows and shuffle behaviour."""

import re

import pytest

from tests.support import (
    READING_SCHEMA,
    at,
    get_executed_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)
from wardlens.operators import audits
from wardlens.operators.audits import audit_record_quality
from wardlens.runtime import create_small_dataframe

ENTRY_SCHEMA = f"{READING_SCHEMA}, stored_at timestamp_ntz"


def generate_entries(spark, num_rows, patient, minute, value):
    ts_expr = f"TIMESTAMP_NTZ '2101-01-01' + make_dt_interval(0, 0, {minute})"
    columns = [
        f"{patient} AS patient_id",
        "'211' AS code",
        f"{ts_expr} AS ts",
        f"double({value}) AS value",
    ]
    return spark.range(num_rows, numPartitions=4).selectExpr(
        *columns, f"{ts_expr} AS stored_at"
    )


@pytest.mark.parametrize(
    "limit", [100, 5, 0], ids=["none crowded", "one crowded", "all crowded"]
)
def test_quality_counts_are_independent_of_skew_threshold(
    cluster_like, monkeypatch, limit
):
    monkeypatch.setattr(audits, "LARGEST_DAY", limit, raising=False)
    # Synthetic events: three values at one timestamp, signed zeros, a null patient ID, a whitespace-padded code
    # and every kind of missing data.
    events = [
        *((1, "211", at(), value, at()) for value in (80, 80, 81, 82, 82)),
        *((2, "211", at(), value, at(24)) for value in (0.0, -0.0)),
        *((None, "211", at(), value, None) for value in (80, 80, 81)),
        (1, " 211", at(), 80, at(24, seconds=1)),
        *((1, code, at(), 80, at()) for code in (None, "", "")),
        *(
            (1, "211", at(), value, at(25))
            for value in (None, float("nan"), float("-inf"))
        ),
        *[(3, None, None, None, at())] * 2,
    ]
    assert collect_sorted_rows(
        audit_record_quality(create_small_dataframe(cluster_like, events, ENTRY_SCHEMA))
    ) == [(19, 5, 2, 5, 4, 4, 2)]
    events_with_valid_rows = [
        *events,
        *((patient_id, "211", at(), 80, at()) for patient_id in range(1_000, 2_000)),
    ]
    assert collect_sorted_rows(
        audit_record_quality(
            create_small_dataframe(cluster_like, events_with_valid_rows, ENTRY_SCHEMA)
        )
    ) == [(1_019, 5, 2, 5, 4, 4, 2)]


def test_empty_input_returns_zero_counts(spark):
    assert collect_sorted_rows(
        audit_record_quality(create_small_dataframe(spark, [], ENTRY_SCHEMA))
    ) == [(0,) * 7]


def test_each_event_is_shuffled_once(cluster_like):
    report_df = audit_record_quality(
        generate_entries(
            cluster_like, 10_000, patient="id % 10", minute="id", value="id % 7"
        )
    )
    assert count_shuffled_rows(report_df) < 10_100


def test_shuffle_partitions_scale_with_event_count(cluster_like, monkeypatch):
    monkeypatch.setattr(audits, "ENTRIES_PER_TASK", 100, raising=False)
    num_partitions = 3 * cluster_like.sparkContext.defaultParallelism
    report_df = audit_record_quality(
        generate_entries(
            cluster_like,
            100 * num_partitions,
            patient="id",
            minute="id",
            value="id % 7",
        )
    )
    assert re.findall(
        r"Exchange hashpartitioning\(.*?, (\d+)\)", get_executed_plan(report_df)
    ) == [str(num_partitions)]


def test_duplicates_are_aggregated_before_shuffle(cluster_like):
    report_df = audit_record_quality(
        generate_entries(
            cluster_like, 10_000, patient="id % 2", minute="0", value="id % 7"
        )
    )
    assert count_shuffled_rows(report_df) < 100
    assert collect_sorted_rows(report_df, "repeats", "conflicts") == [(10_000 - 14, 2)]


def test_skewed_timestamp_is_partitioned_by_value(cluster_like):
    report_df = audit_record_quality(
        generate_entries(
            cluster_like, 120_000, patient="id % 2", minute="0", value="id"
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(.*value", get_executed_plan(report_df)
    )
    assert collect_sorted_rows(report_df, "repeats", "conflicts") == [(0, 2)]
