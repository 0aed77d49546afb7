"""Tests for held-out accuracy on the largest sample tables, which have enough patients for stable estimates."""

from datetime import datetime

import pytest

from tests.support import pairwise_auc
from wardlens.queries import stores, streams, studies
from wardlens.sources.tables import RECORD_TABLES
from wardlens.streaming.feeds import replay_tables_by_cutoff
from wardlens.streaming.training import ModelUpdates


@pytest.fixture(scope="module")
def run(spark, data_root):
    return lambda query: query(spark, f"{data_root}/sf0.1").toArrow().to_pandas()


def test_label_leakage_inflates_original_study_auc(run):
    assert run(studies.shock_risk_study)["auc"][0] > 0.9


def test_auc_is_higher_at_shorter_lead_time(run):
    auc_by_lead = run(studies.lead_time_auc_sweep).set_index("lead_hours")["auc"]
    assert auc_by_lead.between(0.65, 0.95).all() and auc_by_lead[0] > auc_by_lead[22]


def test_saved_model_generalizes_to_unseen_patients(run):
    scores = run(studies.score_with_saved_model)
    assert pairwise_auc(scores["score"], scores["label"]) > 0.65


def test_model_updates_maintain_auc_after_large_initial_batch(run):
    versions = run(streams.stream_model_update)
    assert (versions["auc"] > 0.65).all() and (
        versions["auc"] - versions["auc_before"]
    ).min() > -0.005


def test_model_updates_improve_mean_auc_after_small_initial_batch(
    spark, data_root, tmp_path
):
    job = ModelUpdates(spark, str(tmp_path))
    cutoffs = (datetime(2101, 3, 1), datetime(2102, 1, 1))
    for feeds in replay_tables_by_cutoff(
        spark, RECORD_TABLES, f"{data_root}/sf0.1", cutoffs
    ):
        versions = job.catch_up(*feeds).toPandas()
    assert len(versions) == 3 and (versions["auc"] - versions["auc_before"]).mean() > 0


def test_feature_store_model_is_predictive_without_label_codes(run):
    assert 0.75 < run(stores.feature_store_to_model)["auc"][0] < 0.9
