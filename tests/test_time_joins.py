"""Tests comparing temporal joins and windows with brute-force results. Timestamps span the Unix epoch and differ by microseconds."""

import random
from collections import Counter
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from tests.support import (
    assert_same_table,
    at,
    sort_rows,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
    count_shuffled_rows,
)
from wardlens.operators import joins, trailing
from wardlens.operators.joins import Lookup, as_of_join, range_join, salted_join
from wardlens.operators.trailing import compute_rolling_means
from wardlens.runtime import create_small_dataframe

READING_SCHEMA = "patient_id bigint, ts timestamp_ntz, value double"
GROUPED_READING_SCHEMA = (
    "patient_id bigint, concept string, ts timestamp_ntz, value double"
)
PERIOD_SCHEMA = "patient_id bigint, since timestamp_ntz, until timestamp_ntz"


def random_timestamps(seed, count):
    rng = random.Random(seed)
    return [
        datetime(1970, 1, 1)
        + timedelta(
            hours=6 * rng.randrange(-20, 20), microseconds=rng.choice([-1, 0, 0, 1])
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def readings():
    return [(i % 3, ts, float(i)) for i, ts in enumerate(random_timestamps(1, 300))]


def test_range_join_bounds_are_inclusive(cluster_like, readings):
    periods = [
        (i % 4, *bounds)
        for i, bounds in enumerate(
            zip(random_timestamps(2, 20), random_timestamps(3, 20))
        )
    ]
    expected = [
        (patient_id, ts, value, start_ts, end_ts)
        for patient_id, ts, value in readings
        for period_patient_id, start_ts, end_ts in periods
        if period_patient_id == patient_id and start_ts <= ts <= end_ts
    ]
    periods_df = create_small_dataframe(
        cluster_like, [*periods, (1, None, None)], PERIOD_SCHEMA
    )
    joined_df = range_join(
        create_small_dataframe(cluster_like, readings, READING_SCHEMA),
        periods_df,
        "since",
        "until",
        30,
    )
    assert collect_sorted_rows(joined_df) == sort_rows(expected)


def test_as_of_join_finds_latest_record_across_empty_days(cluster_like, readings):
    records = list({row[:2]: row for row in readings[:60]}.values())
    as_of_keys = {(i % 4, ts) for i, ts in enumerate(random_timestamps(4, 80))}
    expected = [
        (
            patient_id,
            ts,
            max(
                (
                    record[1:]
                    for record in records
                    if record[0] == patient_id and record[1] <= ts
                ),
                default=None,
            ),
        )
        for patient_id, ts in as_of_keys
    ]
    as_of_keys_df = create_small_dataframe(
        cluster_like, as_of_keys, "patient_id bigint, ts timestamp_ntz"
    )
    assert collect_sorted_rows(
        as_of_join(
            as_of_keys_df,
            create_small_dataframe(cluster_like, records, READING_SCHEMA),
            ["patient_id"],
        )
    ) == sort_rows(expected)


def test_rolling_means_match_brute_force_after_outlier_leaves_window(
    cluster_like, readings
):
    rows = [*readings, (0, datetime(1969, 12, 29), 1e300)]
    means = compute_rolling_means(
        create_small_dataframe(cluster_like, rows, READING_SCHEMA).selectExpr(
            "*", "'HR' AS concept"
        ),
        30,
    ).collect()
    assert sorted((row.patient_id, row.ts) for row in means) == sorted(
        {row[:2] for row in rows}
    )
    for row in means:
        start_ts = row.ts - timedelta(hours=30)
        window_values = [
            value
            for patient_id, ts, value in rows
            if patient_id == row.patient_id and start_ts <= ts <= row.ts
        ]
        assert (row.readings, row.value) == (
            len(window_values),
            pytest.approx(fmean(window_values)),
        )


@pytest.mark.parametrize(
    "limit", [1_000, 30, 0], ids=["none crowded", "one crowded", "all crowded"]
)
def test_rolling_means_handle_nulls_and_duplicates_across_time_buckets(
    cluster_like, readings, monkeypatch, limit
):
    monkeypatch.setattr(trailing, "LARGEST_SPAN", limit, raising=False)
    # Synthetic rows: one series with a null patient ID, one with a null concept, a duplicated reading and some null values.
    rows = [
        (patient_id or None, None if patient_id == 1 else "HR", ts, value)
        for patient_id, ts, value in readings
    ]
    rows += [rows[0]] * 40 + [(*row[:3], None) for row in rows[:9]]
    expected = []
    for *series_key, end_ts in {row[:3] for row in rows}:
        window_values = [
            value or 0
            for *key, ts, value in rows
            if key == series_key and end_ts - timedelta(hours=6) <= ts <= end_ts
        ]
        expected.append((*series_key, end_ts, len(window_values), fmean(window_values)))
    readings_df = create_small_dataframe(
        cluster_like, [*rows, (2, "HR", None, 1e9)], GROUPED_READING_SCHEMA
    )
    means = collect_sorted_rows(compute_rolling_means(readings_df, 6))
    assert [row for row in means if row[2]] == sort_rows(expected)
    assert [row[-1] for row in means if not row[2]] == [1e9]


def test_rolling_means_return_no_rows_for_empty_input(spark):
    assert (
        compute_rolling_means(
            create_small_dataframe(spark, [], GROUPED_READING_SCHEMA), 30
        ).collect()
        == []
    )


def make_heart_rates_df(spark, count, interval_seconds):
    ts_expr = f"TIMESTAMP_NTZ '2101-01-01' + make_dt_interval(0, 0, 0, {interval_seconds} * id) AS ts"
    return spark.range(count, numPartitions=4).selectExpr(
        "1L AS patient_id", "'HR' AS concept", ts_expr, "80D AS value"
    )


def test_rolling_means_shuffle_most_readings_once(cluster_like):
    assert (
        count_shuffled_rows(
            compute_rolling_means(make_heart_rates_df(cluster_like, 10_000, 3_600), 30)
        )
        < 12_000
    )


def test_rolling_means_preaggregate_duplicate_timestamps_before_shuffle(cluster_like):
    means_df = compute_rolling_means(make_heart_rates_df(cluster_like, 50_000, 0), 30)
    assert count_shuffled_rows(means_df) < 10
    assert collect_sorted_rows(means_df) == [(1, "HR", at(), 50_000, 80)]


@pytest.mark.parametrize("seconds_apart", [15, 360], ids=["dense", "long"])
def test_rolling_means_distribute_skewed_key_across_partitions(
    cluster_like, monkeypatch, seconds_apart
):
    monkeypatch.setattr(trailing, "CELLS_PER_TASK", 50_000)
    means_df = compute_rolling_means(
        make_heart_rates_df(cluster_like, 60_000, seconds_apart), 30
    )
    partition_sizes = Counter(
        means_df.selectExpr("*", "spark_partition_id() AS task")
        .toArrow()["task"]
        .to_pylist()
    )
    assert (
        partition_sizes.total() == 60_000 and max(partition_sizes.values()) < 60_000 / 3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster_like, how):
    records_df = cluster_like.range(90_000).selectExpr(
        "IF(id % 3 = 2, nullif(id % 500, 5), id % 3) AS patient_id", "id"
    )
    lookup_df = create_small_dataframe(
        cluster_like,
        [(0, "a"), (0, "b"), (2, "c"), (999, "d")],
        "patient_id int, note string",
    )
    salted_df = salted_join(records_df, lookup_df, ["patient_id"], how)
    assert_same_table(
        salted_df.toArrow(), records_df.join(lookup_df, "patient_id", how).toArrow()
    )


def test_joins_distribute_skewed_key_across_partitions(cluster_like):
    ts_expr = "TIMESTAMP_NTZ '2101-01-01' + make_dt_interval(0, 0, 6 * id) AS ts"
    readings_df = cluster_like.range(80_000, numPartitions=64).selectExpr(
        "1L AS patient_id", ts_expr
    )
    periods_df = create_small_dataframe(
        cluster_like, [(1, at(0), at(8000))], PERIOD_SCHEMA
    )
    lookup = Lookup.store(periods_df)
    lookup_with_counts = Lookup.store(
        periods_df.selectExpr("*", "80000 AS record_count")
    )
    duplicate_keys_df = readings_df.drop("ts")
    for joined_df in (
        lookup.join(readings_df),
        lookup_with_counts.join(duplicate_keys_df),
        range_join(readings_df, periods_df, "since", "until", 30),
    ):
        partition_sizes = Counter(
            joined_df.selectExpr("spark_partition_id() AS task")
            .toArrow()["task"]
            .to_pylist()
        )
        assert (
            sum(partition_sizes.values()) == 80_000
            and max(partition_sizes.values()) < 80_000 / 3
        )


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    small_lookup, large_lookup = (
        Lookup.store(spark.range(size).toDF("patient_id")) for size in (10, 11)
    )
    assert small_lookup.small and not large_lookup.small
    records_df = spark.range(2_000_000).selectExpr("id % 2 AS patient_id")
    assert "salt" not in get_executed_plan(
        small_lookup.join(records_df).groupBy().count()
    )
    assert "salt" in get_executed_plan(large_lookup.join(records_df).groupBy().count())


@pytest.mark.parametrize(
    "wide",
    ["repeat('x', 2000)", "sequence(1, 300)", "map(1, array(repeat('x', 2000)))"],
)
def test_lookup_with_wide_rows_is_broadcast_only_within_byte_limit(
    spark, monkeypatch, wide
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    lookup_df = spark.range(10).selectExpr("id AS patient_id", f"{wide} AS note")
    assert (
        Lookup.store(lookup_df.drop("note")).small and not Lookup.store(lookup_df).small
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert Lookup.store(lookup_df).small
