"""Batch processing must be incremental: a batch must not scan readings that it cannot affect."""

from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from tests.support import at, make_records, get_executed_plan, collect_sorted_rows
from wardlens.models.risk import RiskModel
from wardlens.models.saved import SavedModel
from wardlens.plans.feature_store import FeatureStore
from wardlens.plans.history import FeatureHistory, select_history_rows
from wardlens.plans.study import derive_features
from wardlens.rules import CORRECTED, ORIGINAL
from wardlens.sinks.batches import COMPACTION_INTERVAL
from wardlens.streaming.scores import RiskScores

UPDATED_PATIENT_IDS = range(600)
NOW = 24 * 400


def pressures(patient_ids, *readings):
    return [
        (patient_id, "51", at(hours), value)
        for patient_id in patient_ids
        for hours, value in readings
    ]


# The first batch contains unrelated patients on the same dates, plus an earlier stay for the patients updated later.
BATCHES = [
    {
        "chart": pressures(range(1000, 4000), (NOW, 80), (NOW - 30, 120))
        + pressures(UPDATED_PATIENT_IDS, (0, 120)),
        "labs": [
            (patient_id, "51006", at(0), 10) for patient_id in UPDATED_PATIENT_IDS[1::2]
        ],
        "diagnoses": [(patient_id, "99592") for patient_id in UPDATED_PATIENT_IDS[::2]],
    },
    {
        "chart": pressures(UPDATED_PATIENT_IDS, (NOW - 30, 120), (NOW, 80)),
        "labs": [],
        "diagnoses": [],
    },
    {
        "chart": pressures(UPDATED_PATIENT_IDS, (NOW + 1, 70)),
        "labs": [
            (patient_id, "51006", at(NOW), 30)
            for patient_id in UPDATED_PATIENT_IDS[1::2]
        ],
        "diagnoses": [],
    },
]


def corrupt_first_batch(root: Path) -> None:
    """Corrupt the first batch's stored readings so that any attempt to read them fails."""
    files = list(root.glob("**/records/00000001-*/period=*/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"spoiled for the test")


@pytest.mark.parametrize(
    "rules", [ORIGINAL, CORRECTED], ids=["windows", "windows and episodes"]
)
def test_updating_many_patients_skips_unrelated_readings(spark, tmp_path, rules):
    store = FeatureStore(spark, str(tmp_path), rules)
    for batch_id, records in enumerate(BATCHES, start=1):
        if batch_id == len(BATCHES):
            corrupt_first_batch(tmp_path)
        store.apply(batch_id, make_records(spark, **records))
    all_records = make_records(
        spark,
        **{
            kind: [row for batch in BATCHES for row in batch[kind]]
            for kind in BATCHES[0]
        },
    )
    columns = ("patient_id", "feature", "value")
    assert collect_sorted_rows(store.read(), *columns) == collect_sorted_rows(
        derive_features(all_records, rules).long(), *columns
    )


def test_scoring_many_patients_skips_unrelated_readings(spark, tmp_path):
    model = RiskModel(
        ("BUN", "SBP"), np.zeros(2), np.ones(2), np.eye(2), np.array([100.0, 1])
    )
    SavedModel(model, CORRECTED).save(spark, f"{tmp_path}/model")
    job = RiskScores(spark, str(tmp_path), f"{tmp_path}/model")
    for batch_id, records in enumerate(BATCHES, start=1):
        job.apply_batch(
            select_history_rows(make_records(spark, **records), CORRECTED), batch_id
        )
        corrupt_first_batch(tmp_path)
    expected = [
        (patient_id, at(NOW + 1), *((2, 2075) if patient_id % 2 else (1, 75)))
        for patient_id in UPDATED_PATIENT_IDS
    ]
    assert collect_sorted_rows(job.read().where("patient_id < 1000")) == expected


def test_single_output_partition_is_written_by_multiple_tasks(cluster_like, tmp_path):
    chart = pressures(range(5), *((24 * day, 120) for day in range(64)))
    records = make_records(
        cluster_like,
        chart,
        diagnoses=[(patient_id, "4280") for patient_id in range(50)],
    )
    FeatureHistory(cluster_like, str(tmp_path), ORIGINAL).append(
        0, select_history_rows(records, ORIGINAL)
    )
    file_counts = {
        partition_dir.name: len(list(partition_dir.glob("*.parquet")))
        for partition_dir in tmp_path.glob("records/*/period=*")
    }
    assert (
        file_counts.pop("period=__HIVE_DEFAULT_PARTITION__") > 1
        and max(file_counts.values()) > 1
    )


def test_summaries_aggregate_readings_without_sorting(spark, tmp_path):
    history = FeatureHistory(spark, str(tmp_path), ORIGINAL)
    records = make_records(
        spark,
        pressures([1], (0, 120), (1, 80), (1, 80), (50, 70)),
        diagnoses=[(2, "4280")],
    )
    with patch.object(
        history.summaries, "append", wraps=history.summaries.append
    ) as append_spy:
        history.append(0, select_history_rows(records, ORIGINAL))
    collect_set_nodes = [
        node
        for node in get_executed_plan(append_spy.call_args.args[1]).splitlines()
        if "collect_set" in node
    ]
    assert collect_set_nodes and not any("sum(" in node for node in collect_set_nodes)
    summaries_df = history.summaries.read().selectExpr(
        "patient_id", "record_count", "size(days)", "first_low_ts"
    )
    assert collect_sorted_rows(summaries_df) == [(1, 4, 2, at(1)), (2, 1, 0, None)]


def test_episodes_are_tracked_only_while_they_affect_the_label(spark, tmp_path):
    batches = [
        {
            "chart": pressures(range(5), (0, 80), (0.4, 80)),
            "diagnoses": [(0, "99592"), (3, "99592"), (3, "78552")],
        },
        {
            "chart": pressures(range(5), (0.8, 80)),
            "diagnoses": [(0, "99592"), (1, "99592")],
        },
        {"diagnoses": [(2, "99592")]},
        {"chart": pressures([1], (0.2, 120))},
    ]
    positive_ids_by_batch = [[3], [0, 1, 3], [0, 1, 2, 3], [0, 2, 3]]
    for batch_id, (records, expected_ids) in enumerate(
        zip(batches, positive_ids_by_batch), COMPACTION_INTERVAL - 2
    ):
        history = FeatureHistory(spark, str(tmp_path), CORRECTED)
        history.append(
            batch_id, select_history_rows(make_records(spark, **records), CORRECTED)
        )
        cohort_df = history.cohort(history.summaries.read()).rows
        assert collect_sorted_rows(cohort_df.where("label = 1"), "patient_id") == [
            (patient_id,) for patient_id in expected_ids
        ]
    assert collect_sorted_rows(
        history.episodes.pressures.records.read().groupBy("patient_id").count()
    ) == [(0, 3), (1, 4), (2, 3)]
