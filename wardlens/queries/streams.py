"""Streaming jobs run over a replay of the source tables. Each returns its output table after the last micro-batch.

A replay reprocesses all rows, so ``output`` must be a new or empty directory. Only jobs on live feeds can resume.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.scoring import fit_and_save
from wardlens.queries._inputs import (
    DELIVERY_CUTOFFS,
    load_allow_list,
    rename_to_subject_id,
)
from wardlens.runtime import resolve_output_dir
from wardlens.sinks.files import list_names
from wardlens.sources.tables import (
    CHART_EVENTS,
    CHART_EXTRACT,
    LAB_EVENTS,
    RECORD_TABLES,
    read_source_records,
)
from wardlens.streaming.feeds import (
    replay_tables_by_cutoff,
    replay_table,
    replay_tables,
)
from wardlens.streaming.ingest import ExtractIngest
from wardlens.streaming.pressure import HypotensionAlerts, LabsAfterLowPressure
from wardlens.streaming.scores import RiskScores
from wardlens.streaming.summaries import HourlyVitals, IndexTimes, WindowMeans
from wardlens.streaming.training import ModelUpdates


def _resolve_output_root(spark: SparkSession, output: str | None, purpose: str) -> str:
    if output and list_names(spark, output):
        raise ValueError(
            f"a replay into {output} would count rows twice, because that folder is not empty"
        )
    return resolve_output_dir(spark, output, purpose)


def stream_extract_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse incoming chart extract lines into typed, grouped readings and quarantine malformed lines."""
    job = ExtractIngest(
        spark,
        _resolve_output_root(spark, output, "ingest"),
        load_allow_list(spark, data_dir, "chart"),
    )
    readings = job.catch_up(replay_table(spark, CHART_EXTRACT, data_dir))
    return readings.select("line_id", "patient_id", "concept", "ts", "value")


def stream_hourly_vitals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the count, mean and range of each vital sign per patient and hour, deduplicating redelivered rows."""
    job = HourlyVitals(spark, _resolve_output_root(spark, output, "hourly-vitals"))
    return rename_to_subject_id(
        job.catch_up(replay_table(spark, CHART_EVENTS, data_dir))
    )


def stream_window_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Average chart readings over 30-hour windows that slide every six hours."""
    job = WindowMeans(spark, _resolve_output_root(spark, output, "window-means"))
    return rename_to_subject_id(
        job.catch_up(replay_table(spark, CHART_EVENTS, data_dir))
    )


def stream_index_times(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each patient's label and index time as readings and diagnoses arrive."""
    job = IndexTimes(spark, _resolve_output_root(spark, output, "index-times"))
    return rename_to_subject_id(
        job.catch_up(*replay_tables(spark, RECORD_TABLES, data_dir))
    )


def stream_hypotension_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on each hypotensive episode longer than 30 minutes; late readings can update or retract alerts."""
    job = HypotensionAlerts(spark, _resolve_output_root(spark, output, "alerts"))
    return rename_to_subject_id(
        job.catch_up(replay_table(spark, CHART_EVENTS, data_dir))
    )


def stream_labs_after_low_pressure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the chart and lab streams to find labs drawn within six hours after a low blood pressure reading."""
    job = LabsAfterLowPressure(
        spark, _resolve_output_root(spark, output, "labs-after-lows")
    )
    return rename_to_subject_id(
        job.catch_up(*replay_tables(spark, [CHART_EVENTS, LAB_EVENTS], data_dir))
    )


def stream_risk_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the corrected model, then keep each patient's score current as of their latest reading."""
    root = _resolve_output_root(spark, output, "risk-scores")
    fit_and_save(read_source_records(spark, data_dir), f"{root}/model")
    job = RiskScores(spark, root, f"{root}/model")
    return rename_to_subject_id(
        job.catch_up(*replay_tables(spark, RECORD_TABLES, data_dir))
    )


def stream_model_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the SVM incrementally on newly labelled patients and return each saved version's hold-out accuracy."""
    job = ModelUpdates(spark, _resolve_output_root(spark, output, "model-updates"))
    for feeds in replay_tables_by_cutoff(
        spark, RECORD_TABLES, data_dir, DELIVERY_CUTOFFS
    ):
        job.catch_up(*feeds)
    return job.read()
