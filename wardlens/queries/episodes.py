"""Queries for hypotension episodes: onset, duration and lab results at onset."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.cohorts import sweep_episode_rule
from wardlens.operators.episodes import (
    get_first_low_times,
    flag_sustained,
    get_labs_at_onset,
    find_hypotension_episodes,
)
from wardlens.queries._inputs import rename_to_subject_id, load_lab_readings, pressures
from wardlens.rules import ORIGINAL
from wardlens.sources.tables import DIAGNOSES

SWEPT_THRESHOLDS = (80, 85, 90, 95, 100)
SWEPT_MINUTES = (15, 30, 60)


def first_threshold_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each patient's first systolic reading below 90."""
    return rename_to_subject_id(
        get_first_low_times(pressures(spark, data_dir), ORIGINAL)
    )


def sustained_low_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each patient with a systolic reading had a hypotension episode longer than 30 minutes."""
    return rename_to_subject_id(flag_sustained(pressures(spark, data_dir), ORIGINAL))


def hypotension_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hypotension episode with its minimum pressure and its start, end and recovery times."""
    return rename_to_subject_id(
        find_hypotension_episodes(pressures(spark, data_dir), ORIGINAL)
    )


def episode_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive cohort size for each threshold and duration used to define sustained hypotension."""
    diagnoses_df = DIAGNOSES.read(spark, data_dir)
    return sweep_episode_rule(
        pressures(spark, data_dir),
        diagnoses_df,
        ORIGINAL,
        SWEPT_THRESHOLDS,
        SWEPT_MINUTES,
    )


def labs_at_episode_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest renal and acid-base lab results as of the onset of each sustained episode."""
    sustained_df = find_hypotension_episodes(
        pressures(spark, data_dir), ORIGINAL
    ).where("sustained")
    return rename_to_subject_id(
        get_labs_at_onset(sustained_df, load_lab_readings(spark, data_dir), ORIGINAL)
    )
