"""Tests for evaluation metrics and exact order statistics, computed across partitions and checked by brute force."""

import math
from statistics import median

import numpy as np
import pytest

from tests.support import pairwise_auc, collect_sorted_rows, run_sql, session_settings
from wardlens.operators import evaluation
from wardlens.operators.evaluation import (
    compute_auc,
    bootstrap_auc,
    rank_by_risk,
    compute_risk_deciles,
    compute_roc_curve,
)
from wardlens.operators.ordering import compute_exact_medians
from wardlens.queries.evaluation import bootstrap_auc_interval
from wardlens.queries.evaluation_sql import SHOCK_INDEX
from wardlens.runtime import create_small_dataframe


def make_scores_df(spark, scores, labels):
    return create_small_dataframe(
        spark,
        zip(range(len(scores)), scores, labels),
        "patient_id bigint, score double, label int",
    )


@pytest.fixture(scope="module")
def sample():
    """Return scores and labels with many tied scores, a third of which share a single value."""
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 900)
    scores = np.floor(10 * rng.normal(labels, 1.0))
    scores[::3] = 2.0
    return scores, labels


@pytest.mark.parametrize(
    ("scores", "labels", "expected"),
    [
        ([0.1, 0.5, 0.5, 0.9], [0, 0, 1, 1], (2, 2, 0.875)),
        ([-0.0, 0.0], [0, 1], (1, 1, 0.5)),
        ([math.inf, -math.inf, None, math.nan, 1.0], [0, 1, 1, 1, None], (1, 1, 0.0)),
        ([0.1, 0.2], [1, 1], (2, 0, None)),
        ([], [], (0, 0, None)),
    ],
)
def test_auc_matches_hand_computed_values(cluster_like, scores, labels, expected):
    assert collect_sorted_rows(
        compute_auc(make_scores_df(cluster_like, scores, labels))
    ) == [expected]


def test_grouped_auc_matches_pairwise_auc(cluster_like, sample):
    scores, labels = sample
    scores_df = make_scores_df(cluster_like, scores, labels).selectExpr(
        "*", "patient_id % 2 AS half"
    )
    auc_by_group = dict(
        compute_auc(scores_df, ["half"]).select("half", "auc").collect()
    )
    assert auc_by_group == {
        half: pytest.approx(pairwise_auc(scores[half::2], labels[half::2]))
        for half in (0, 1)
    }


def test_roc_points_count_scores_at_or_above_threshold(cluster_like, sample):
    scores, labels = sample
    expected = [
        (
            point,
            threshold,
            np.sum(labels[scores >= threshold]),
            np.sum(1 - labels[scores >= threshold]),
        )
        for point, threshold in enumerate(np.unique(scores)[::-1], start=1)
    ]
    roc_df = compute_roc_curve(make_scores_df(cluster_like, scores, labels))
    assert (
        collect_sorted_rows(
            roc_df, "point", "threshold", "true_positives", "false_positives"
        )
        == expected
    )


def test_ranks_have_no_gaps_and_break_ties_by_id(cluster_like, sample):
    scores, labels = sample
    expected = list(enumerate(np.argsort(-scores, kind="stable"), start=1))
    assert (
        collect_sorted_rows(
            rank_by_risk(make_scores_df(cluster_like, scores, labels)),
            "rank",
            "patient_id",
        )
        == expected
    )


def test_metrics_are_null_without_positive_labels(spark):
    negatives_df = make_scores_df(spark, [3.0, 2.0, 1.0], [0, 0, 0])
    assert collect_sorted_rows(
        compute_risk_deciles(negatives_df), "decile", "captured_share"
    ) == [(1, None), (4, None), (7, None)]
    assert collect_sorted_rows(compute_roc_curve(negatives_df), "point", "tpr") == [
        (1, None),
        (2, None),
        (3, None),
    ]
    assert collect_sorted_rows(bootstrap_auc(negatives_df)) == [
        (3, None, None, None, None)
    ]


def test_exact_medians_of_odd_and_even_sized_groups(cluster_like, sample):
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "even": sample[0].tolist(),
        "odd": sample[0][1::3][:299].tolist(),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    medians_df = compute_exact_medians(
        create_small_dataframe(cluster_like, rows, "name string, value double"),
        ["name"],
    )
    assert dict(medians_df.collect()) == {
        name: median(values) for name, values in groups.items()
    }


def test_bootstrap_is_independent_of_partitioning(spark, sample, monkeypatch):
    monkeypatch.setattr(evaluation, "SCORES_PER_CHUNK", 7)
    scores_df = make_scores_df(spark, *sample)
    expected = bootstrap_auc(scores_df, 20).first()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert bootstrap_auc(scores_df.repartition(3), 20).first() == pytest.approx(
            expected
        )


@pytest.mark.parametrize("chunk_size", [25, 10_000])
def test_bootstrap_interval_agrees_with_delong(
    spark, data_dir, monkeypatch, chunk_size
):
    monkeypatch.setattr(evaluation, "SCORES_PER_CHUNK", chunk_size)
    patients = run_sql(SHOCK_INDEX, data_dir)
    scores = patients["score"].to_numpy()
    labels = patients["label"].to_numpy()
    concordance = (
        np.sign(scores[labels == 1, None] - scores[None, labels == 0]) + 1
    ) / 2
    std_error = math.sqrt(
        sum(
            concordance.mean(axis).var(ddof=1) / concordance.shape[1 - axis]
            for axis in (0, 1)
        )
    )

    result = bootstrap_auc_interval(spark, data_dir).first()
    assert (result.patients, result.auc) == (
        len(scores),
        pytest.approx(concordance.mean()),
    )
    assert result.std_error == pytest.approx(std_error, rel=0.25)
    assert result.auc_low == pytest.approx(result.auc - 1.96 * std_error, abs=std_error)
    assert result.auc_high == pytest.approx(
        result.auc + 1.96 * std_error, abs=std_error
    )
