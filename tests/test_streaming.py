"""Tests for streaming jobs using hand-built micro-batches, late data and a restart before every batch."""

import random
import uuid
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import at, make_records, collect_sorted_rows, stop_before_publishing
from tests.ward import write_rows
from wardlens.models.risk import RiskModel
from wardlens.models.saved import SavedModel
from wardlens.models.validation import with_split
from wardlens.operators.episodes import build_episode_alerts
from wardlens.plans.history import select_history_rows
from wardlens.rules import CORRECTED, DEFAULT_SETTINGS, ORIGINAL
from wardlens.runtime import get_shared_dir, create_small_dataframe
from wardlens.sinks.batches import COMPACTION_INTERVAL
from wardlens.sources.tables import CHART_EVENTS, DIAGNOSES, LAB_EVENTS, RECORD_TABLES
from wardlens.streaming.feeds import (
    MAX_BYTES_PER_TRIGGER,
    replay_tables_by_cutoff,
    replay_table,
    read_line_stream,
    read_table_stream,
)
from wardlens.streaming.ingest import ExtractIngest
from wardlens.streaming.job import STATE_SETTINGS
from wardlens.streaming.pressure import HypotensionAlerts, LabsAfterLowPressure
from wardlens.streaming.scores import RiskScores
from wardlens.streaming.summaries import HourlyVitals, IndexTimes, WindowMeans
from wardlens.streaming.training import ModelUpdates


class StreamingHarness:
    """Test harness that writes rows as source files and runs a new job instance for each batch."""

    def __init__(self, spark, folder: Path, make_job, *tables):
        self.spark = spark
        self.folder = folder
        self.make_job = make_job
        self.tables = tables
        for table in tables:
            (folder / table.name).mkdir()

    def job(self):
        return self.make_job(self.spark, str(self.folder / "job"))

    def deliver(self, chart=(), labs=(), diagnoses=()):
        for table, rows in zip(RECORD_TABLES, (chart, labs, diagnoses)):
            if rows:
                write_rows(
                    self.folder / table.name / f"{uuid.uuid4().hex}.parquet",
                    table.name,
                    rows,
                )
        streams = [
            read_table_stream(self.spark, table, str(self.folder / table.name))
            for table in self.tables
        ]
        return collect_sorted_rows(self.job().catch_up(*streams))

    def deliver_with_a_stop(self, table_name, batch_id, **rows):
        """Fail the batch just before it is committed to ``table_name``, then restart the job."""
        with stop_before_publishing(table_name, batch_id), pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            self.deliver(**rows)
        return self.deliver()


def test_hourly_vitals_drop_duplicates_and_include_late_readings(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, HourlyVitals, CHART_EVENTS)
    first_row = (1, 1, "211", at(0, 59), 80)
    far_future_row = (2, 1, "211", at(9000), 60)
    harness.deliver(chart=[first_row, first_row, far_future_row])
    assert harness.deliver_with_a_stop(
        "result", 1, chart=[first_row, (3, *first_row[1:]), (4, 1, "211", at(0), 110)]
    ) == [
        (1, "HR", at(0), 3, 90, 80, 110),
        (1, "HR", at(9000), 1, 60, 60, 60),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_state_recovers_from_failure_after_sink_write(spark, tmp_path):
    class FailAfterWriteJob(WindowMeans):
        def apply_batch(self, batch, batch_id):
            super().apply_batch(batch, batch_id)
            raise InterruptedError

    harness = StreamingHarness(spark, tmp_path, FailAfterWriteJob, CHART_EVENTS)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        harness.deliver(chart=[(1, 1, "211", at(6), 80)])
    harness.make_job = WindowMeans
    assert [
        row[2:]
        for row in harness.deliver(chart=[(2, 1, "211", at(6, seconds=-1), 100)])
    ] == [
        (at(6), 1, 100),
        *((at(hour), 2, 90) for hour in (12, 18, 24, 30)),
        (at(36), 1, 80),
    ]


def test_index_times_handle_out_of_order_diagnoses_and_readings(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, IndexTimes, *RECORD_TABLES)
    assert harness.deliver(
        chart=[(1, 1, "51", at(50), 80)], diagnoses=[(1, 2, "78552")]
    ) == [
        (1, 0, at(50), at(50), at(50)),
        (2, 1, None, None, None),
    ]
    assert harness.deliver(
        [(2, 1, "51", at(30), 85)], [(1, 2, "51006", at(22), 20)], [(2, 1, "78552")]
    ) == [
        (1, 1, at(30), at(50), at(8)),
        (2, 1, None, at(22), at(0)),
    ]


def test_late_pressure_readings_create_update_and_retract_alerts(spark, tmp_path):
    def make_pressure_rows(*rows):
        return [
            (0, patient_id, "51", at(23, minute), value)
            for patient_id, minute, value in rows
        ]

    harness = StreamingHarness(spark, tmp_path, HypotensionAlerts, CHART_EVENTS)
    unaffected_alert = (2, at(23), at(23, 31), 70)
    assert harness.deliver(
        make_pressure_rows((1, 40, 85), (2, 0, 70), (2, 31, 90))
    ) == [unaffected_alert]
    assert harness.deliver(make_pressure_rows((1, 90, 60))) == [
        (1, at(23, 40), at(23, 90), 60),
        unaffected_alert,
    ]
    updated_alerts = harness.deliver_with_a_stop(
        "result", 2, chart=make_pressure_rows((1, 0, 88))
    )
    assert updated_alerts == [(1, at(23), at(23, 40), 85), unaffected_alert]
    assert harness.deliver(make_pressure_rows((1, 20, 120), (1, 65, 120))) == [
        unaffected_alert
    ]


@pytest.mark.parametrize("step", [15, 700], ids=["within hours", "over days"])
def test_alerts_match_batch_results_with_out_of_order_data_and_compaction(
    spark, tmp_path, step
):
    rng = random.Random(4)
    job = HypotensionAlerts(spark, str(tmp_path))
    all_rows = []
    schema = "patient_id bigint, ts timestamp_ntz, value double"
    for batch_id in range(COMPACTION_INTERVAL - 4, COMPACTION_INTERVAL + 1):
        timestamps = [at(22, step * rng.randrange(16)) for _ in range(90)]
        rows = [
            (rng.randrange(40), ts, rng.choice([70, 89, 90, 95])) for ts in timestamps
        ]
        all_rows += rows
        job.apply_batch(create_small_dataframe(spark, rows, schema), batch_id)
        assert collect_sorted_rows(job.read()) == collect_sorted_rows(
            build_episode_alerts(
                create_small_dataframe(spark, all_rows, schema), ORIGINAL
            )
        )
    assert len(job.log.pressures.records.folder.live()) == 2


def test_labs_join_low_pressure_readings_in_any_arrival_order(spark, tmp_path):
    harness = StreamingHarness(
        spark, tmp_path, LabsAfterLowPressure, CHART_EVENTS, LAB_EVENTS
    )
    assert (
        harness.deliver(
            labs=[(1, 1, "51006", at(7), 20), (2, 1, "51006", at(7, seconds=1), 21)]
        )
        == []
    )
    assert harness.deliver(
        chart=[(1, 1, "51", at(1), 70), (2, 1, "51", at(2), 90)]
    ) == [(1, 1, "BUN", at(7), 20, 70, at(1))]
    late_batch = {
        "chart": [(3, 1, "51", at(7), 80)],
        "labs": [(3, 1, "50912", at(1), 2)],
    }
    assert harness.deliver_with_a_stop("result", 2, **late_batch) == [
        (1, 1, "BUN", at(7), 20, 70, at(7)),
        (2, 1, "BUN", at(7, seconds=1), 21, 80, at(7)),
        (3, 1, "CREATININE", at(1), 2, 70, at(1)),
    ]


def test_ingest_recovers_from_failure_between_table_writes(spark, tmp_path):
    def run_ingest():
        job = ExtractIngest(
            spark,
            str(tmp_path / "job"),
            create_small_dataframe(spark, [("211",), ("7102",)], "code string"),
        )
        return job, job.catch_up(
            read_line_stream(spark, str(tmp_path / "lines"), batch_bytes=1)
        )

    (tmp_path / "lines").mkdir()
    # Synthetic lines: two valid duplicates, one malformed, one not allow-listed and one with no mapped concept.
    text = "07,211,{0},80\r\n07,211,{0},80\n07,211,{0},x\n07,618,{0},x\n07,7102,{0},37\n".format(
        at()
    )
    for name in ("a.csv", "b.csv"):
        (tmp_path / "lines" / name).write_bytes(text.encode())
    with stop_before_publishing("result", 1), pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        run_ingest()
    job, readings_df = run_ingest()
    assert (
        collect_sorted_rows(readings_df, "patient_id", "concept", "ts", "value")
        == [("07", "HR", at(), 80)] * 4
    )
    assert (
        collect_sorted_rows(job.quarantine.read(), "reason", "line")
        == [("bad_value", f"07,211,{at()},x")] * 2
    )


@pytest.fixture
def model_dir(spark, tmp_path):
    """Save a model that scores 1000 * heart failure diagnosis count + mean BUN + 0.1 * heart rate."""
    model = RiskModel(
        ("BUN", "ChroHF", "HR"),
        np.zeros(3),
        np.ones(3),
        np.eye(3),
        np.array([1, 1000, 0.1]),
    )
    SavedModel(model, CORRECTED).save(spark, str(tmp_path / "model"))
    return str(tmp_path / "model")


def test_risk_scores_are_computed_as_of_latest_reading(spark, tmp_path, model_dir):
    harness = StreamingHarness(
        spark, tmp_path, partial(RiskScores, model_dir=model_dir), *RECORD_TABLES
    )
    diagnoses = [(1, 2, "4280"), (2, 1, "78552")]
    assert harness.deliver([(1, 1, "211", at(0), 80)], diagnoses=diagnoses) == [
        (1, at(0), 1, 8)
    ]
    chart = [(2, 1, "211", at(1), 60), (3, 2, "618", at(5), 18)]
    assert harness.deliver_with_a_stop(
        "result", 1, chart=chart, labs=[(1, 1, "51006", at(31), 20)]
    ) == [
        (1, at(31), 2, 26),
        (2, at(5), 2, 1000),
    ]


def test_risk_scores_retain_old_labs_and_expire_old_chart_readings_across_compaction(
    spark, tmp_path, model_dir
):
    job = RiskScores(spark, str(tmp_path / "job"), model_dir)
    batches = [
        {
            "chart": [(1, "211", at(0), 500)],
            "labs": [(1, "51006", at(-9000), 5)],
            "diagnoses": [(1, "4280")],
        },
        {"chart": [(1, "211", at(1), 20), (2, "211", at(0), 40)]},
        {"chart": [(1, "211", at(31), 40)], "labs": [(1, "51006", at(2), 7)]},
    ]
    for batch_id, records in enumerate(batches, COMPACTION_INTERVAL - 2):
        job.apply_batch(
            select_history_rows(make_records(spark, **records), CORRECTED), batch_id
        )
    assert len(job.history.summaries.folder.live()) == 2
    assert collect_sorted_rows(job.read()) == [(1, at(31), 3, 1009), (2, at(0), 1, 4)]


def test_risk_scores_store_only_readings_within_lookback_window(
    spark, tmp_path, model_dir
):
    harness = StreamingHarness(
        spark, tmp_path, partial(RiskScores, model_dir=model_dir), *RECORD_TABLES
    )
    assert harness.deliver(diagnoses=[(1, 1, "4280")]) == []
    hourly_readings = [(hour, 1, "211", at(hour), hour) for hour in range(96)]
    assert harness.deliver(hourly_readings, [(1, 1, "51006", at(0), 20)]) == [
        (1, at(95), 3, 1028)
    ]
    stored_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "job/records")
    )
    assert collect_sorted_rows(stored_df, "ts") == [
        (at(hour),) for hour in range(65, 96)
    ]
    late_batch = {
        "chart": [(96, 1, "211", at(65), 400), (97, 1, "211", at(64), 9)],
        "labs": [(2, 1, "51006", at(-900), 40)],
    }
    assert harness.deliver_with_a_stop("summaries", 2, **late_batch) == [
        (1, at(95), 3, 1039)
    ]

    saved_model = SavedModel.load(spark, model_dir)
    replace(saved_model, rules=replace(saved_model.rules, lookback_hours=31)).save(
        spark, model_dir
    )
    with pytest.raises(ValueError, match="shorter look-back"):
        harness.job()


def test_model_updates_wait_for_both_classes_and_resume_after_failure(spark, tmp_path):
    def make_admissions(patient_ids, with_diagnoses=True):
        """Build records in which odd patient IDs have shock and elevated heart and respiratory rates."""
        vitals = [("211", 70, 40), ("618", 15, 8)]
        chart = [
            (0, n, item_id, at(), baseline + n % 2 * shock_offset + n % 7)
            for n in patient_ids
            for item_id, baseline, shock_offset in vitals
        ]
        chart += [(0, n, "211", at(22), 70) for n in patient_ids]
        return {
            "chart": chart,
            "diagnoses": [
                (0, n, ["4019", "78552"][n % 2]) for n in patient_ids if with_diagnoses
            ],
        }

    settings = replace(DEFAULT_SETTINGS, components=2, iterations=10)
    harness = StreamingHarness(
        spark, tmp_path, partial(ModelUpdates, settings=settings), *RECORD_TABLES
    )
    assert harness.deliver(**make_admissions(range(0, 40, 2))) == []
    harness.deliver(**make_admissions(range(1, 40, 2)))
    first_model = SavedModel.load(spark, harness.job().model_dir).model
    next_batch = make_admissions(range(40, 70))
    next_batch["chart"] += make_admissions(range(70, 80), with_diagnoses=False)["chart"]
    harness.deliver_with_a_stop("models", 2, **next_batch)

    reports_df = (
        harness.job()
        .read()
        .selectExpr("version", "train_patients + test_patients", "auc")
    )
    assert collect_sorted_rows(reports_df) == [(1, 40, 1.0), (2, 30, 1.0)]
    second_model = SavedModel.load(spark, harness.job().model_dir).model
    assert np.array_equal(
        first_model.loadings, second_model.loadings
    ) and not np.array_equal(first_model.weights, second_model.weights)

    new_patients_df = with_split(
        spark.range(100, 120).toDF("patient_id"), settings
    ).where("split = 'train'")
    patient_id = new_patients_df.first().patient_id
    elevated_vitals = [
        (0, patient_id, "211", at(), 120),
        (0, patient_id, "618", at(), 30),
    ]
    harness.deliver(chart=elevated_vitals, diagnoses=[(0, patient_id, "4019")])
    third_model = SavedModel.load(spark, harness.job().model_dir).model
    assert (
        np.ptp(third_model.weights / second_model.weights) > 1e-3
    ), "one surprising patient must turn the weights a little"


@pytest.mark.parametrize(
    ("files", "batch_bytes", "expected"),
    [(1, MAX_BYTES_PER_TRIGGER, 3), (6, MAX_BYTES_PER_TRIGGER, 3), (6, 1, 6)],
)
def test_replay_emits_each_row_exactly_once_in_bounded_batches(
    spark, tmp_path, files, batch_bytes, expected
):
    spark.range(100, numPartitions=files).toDF("row_id").write.parquet(
        DIAGNOSES.path(str(tmp_path))
    )
    batches = []
    writer = replay_table(
        spark, DIAGNOSES, str(tmp_path), batch_bytes
    ).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append([row.row_id for row in batch_df.collect()])
    )
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert len(batches) == expected and sorted(
        row_id for batch in batches for row_id in batch
    ) == list(range(100))


def test_replay_by_cutoff_emits_each_row_exactly_once_without_copying_table(
    spark, tmp_path
):
    timestamps = [None, at(0), at(1), at(1), at(3, seconds=-1), at(9)]
    rows = [(i, i % 2, "4280", ts) for i, ts in enumerate(timestamps)] * 2
    create_small_dataframe(spark, rows, DIAGNOSES.schema).write.parquet(
        DIAGNOSES.path(str(tmp_path))
    )
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    initial_files = set(shared_dir.glob("deliveries-*/**/*.parquet"))
    batches = []
    for (stream_df,) in replay_tables_by_cutoff(
        spark, [DIAGNOSES], str(tmp_path), [at(1), at(3), at(4)]
    ):
        writer = stream_df.writeStream.trigger(availableNow=True).foreachBatch(
            lambda rows, _: batches.append(collect_sorted_rows(rows))
        )
        writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert batches == [
        [rows[i] for i in sorted(indices * 2)]
        for indices in ([0, 1], [2, 3, 4], [], [5])
    ]
    assert set(shared_dir.glob("deliveries-*/**/*.parquet")) == initial_files
