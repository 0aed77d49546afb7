"""Detect episodes of hypotension (low systolic pressure).

Each patient's readings are ordered by timestamp, then by ascending value. A value below the threshold starts an
episode. A value above it (a recovery reading) ends the episode and is excluded from it. A value equal to the
threshold continues an episode but cannot start one. There is no maximum gap between readings.

No task sorts a patient's full history. A *run* is a sequence of readings up to and including the next recovery
reading, and summaries of adjacent runs can be merged. Runs are first computed per patient-day; only those at day
boundaries, at most two per day, are then grouped by patient and merged across days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import named_exprs
from wardlens.operators.joins import as_of_join, range_join
from wardlens.rules import StudyRules

EPISODE_COLUMNS = (
    "patient_id",
    "start_ts",
    "end_ts",
    "readings",
    "lowest",
    "recovered_ts",
)


def _merge_runs(segments: DataFrame, order: str) -> DataFrame:
    """Merge consecutive segments into runs per patient, threshold and ``day``, ending a run at each recovery.

    Each segment has two counts of readings at or below the threshold: ``held`` counts all of them and applies if an
    episode is already open, while ``readings`` counts only from the segment's first below-threshold reading.
    """
    window_spec = f"PARTITION BY patient_id, day, threshold ORDER BY {order}"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    windowed = segments.selectExpr(
        "*",
        f"count(recovered_ts) {over_preceding} AS closings_before",
        f"max(recovered_ts) {over_preceding} AS last_closed",
        f"max(start_ts) {over_preceding} AS last_opened",
        f"lag(recovered_ts) OVER ({window_spec}) IS NOT NULL AS follows_closing",
    )
    already_open = (
        "last_opened IS NOT NULL AND (last_closed IS NULL OR last_opened > last_closed)"
    )
    return (
        windowed.where("held > 0 OR NOT follows_closing")
        .groupBy("patient_id", "day", "threshold", F.expr("closings_before AS run"))
        .agg(
            *named_exprs(
                start_ts="min(start_ts)",
                end_ts="max(end_ts)",
                held="sum(held)",
                readings=f"sum(IF({already_open}, held, readings))",
                lowest="min(lowest)",
                recovered_ts="max(recovered_ts)",
            )
        )
    )


def _find_daily_runs(pressures: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Find the runs within each patient-day for each ``threshold``.

    Readings that share a timestamp and fall on the same side of every threshold are aggregated before the first
    shuffle. They are exploded per threshold only after repartitioning by patient and day.
    """
    threshold_literals = [
        f"{float(threshold)!r}D" for threshold in sorted(set(thresholds))
    ]
    band = " + ".join(f"sign(value - {literal})" for literal in threshold_literals)
    segments = (
        pressures.groupBy("patient_id", "ts", F.expr(f"{band} AS band"))
        .agg(*named_exprs(value="min(value)", copies="count(*)"))
        .selectExpr("*", "CAST(ts AS DATE) AS day")
        .repartition("patient_id", "day")
        .selectExpr(
            "*", f"explode(array({', '.join(threshold_literals)})) AS threshold"
        )
        .selectExpr(
            "patient_id",
            "day",
            "threshold",
            "ts",
            "IF(value < threshold, ts, NULL) AS start_ts",
            "IF(value <= threshold, ts, NULL) AS end_ts",
            "IF(value <= threshold, copies, 0) AS held",
            "IF(value < threshold, copies, 0) AS readings",
            "value AS lowest",
            "IF(value > threshold, ts, NULL) AS recovered_ts",
        )
    )
    daily_runs = _merge_runs(segments, order="ts, lowest")
    # A run bounded by recoveries on both sides is complete and keeps its day; the rest get a null day to be merged.
    return daily_runs.withColumns(
        {
            "found_on": F.col("day"),
            "day": F.expr("IF(run > 0 AND recovered_ts IS NOT NULL, day, NULL)"),
        }
    )


def _merge_runs_across_days(daily_runs: DataFrame) -> DataFrame:
    return _merge_runs(daily_runs, order="found_on, run").select(
        "threshold", *EPISODE_COLUMNS
    )


def find_pressure_runs(pressures: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return all runs, at least one per patient and ``threshold``. Runs with a ``start_ts`` are episodes."""
    return _merge_runs_across_days(_find_daily_runs(pressures, thresholds))


def find_candidate_runs(
    pressures: DataFrame, thresholds: Sequence[float], minutes: int
) -> DataFrame:
    """Prune :func:`find_pressure_runs`, keeping all runs longer than ``minutes`` and at least one run per patient.

    Shorter intraday runs are dropped before the next shuffle. Few longer runs fit in a day, so the remaining runs are
    partitioned by patient, and a per-patient aggregation needs no further shuffle.
    """
    daily_runs = _find_daily_runs(pressures, thresholds).where(
        F.col("day").isNull() | lasts_longer_than(minutes)
    )
    return _merge_runs_across_days(daily_runs.repartition("patient_id"))


def lasts_longer_than(minutes: int | str) -> Column:
    """Return a predicate for episodes whose last reading is more than ``minutes`` after their first."""
    return F.expr(
        f"coalesce(end_ts > start_ts + make_dt_interval(0, 0, {minutes}), false)"
    )


def find_hypotension_episodes(pressures: DataFrame, rules: StudyRules) -> DataFrame:
    """Return each episode's time range, reading count, lowest value, recovery time and ``sustained`` flag."""
    episodes = find_pressure_runs(pressures, [rules.low_pressure]).where(
        "start_ts IS NOT NULL"
    )
    return episodes.select(
        *EPISODE_COLUMNS, lasts_longer_than(rules.sustained_minutes).alias("sustained")
    )


def flag_sustained(pressures: DataFrame, rules: StudyRules) -> DataFrame:
    """Return one row per patient with a pressure reading, with ``flagged`` true if any episode is sustained."""
    runs = find_candidate_runs(pressures, [rules.low_pressure], rules.sustained_minutes)
    return runs.groupBy("patient_id").agg(
        F.bool_or(lasts_longer_than(rules.sustained_minutes)).alias("flagged")
    )


def get_first_low_times(pressures: DataFrame, rules: StudyRules) -> DataFrame:
    """Return the timestamp of each patient's first reading below the threshold, with no minimum duration."""
    low_readings = pressures.where(F.col("value") < rules.low_pressure)
    return low_readings.groupBy("patient_id").agg(*named_exprs(first_low_ts="min(ts)"))


def build_episode_alerts(pressures: DataFrame, rules: StudyRules) -> DataFrame:
    """Return the reading time at which each episode became sustained (``alert_ts``) and the ``lowest`` value up to it.

    Sustained episodes do not overlap, so the range join compares a reading with only the few in its six-hour block.
    """
    episodes = (
        find_hypotension_episodes(pressures, rules)
        .where("sustained")
        .select("patient_id", "start_ts", "end_ts")
    )
    low_readings = pressures.where(F.col("value") <= rules.low_pressure)
    min_per_ts = low_readings.groupBy("patient_id", "ts").agg(
        *named_exprs(value="min(value)")
    )
    is_sustained = f"ts > start_ts + INTERVAL {rules.sustained_minutes} MINUTES"
    return (
        range_join(min_per_ts, episodes, "start_ts", "end_ts", block_hours=6)
        .groupBy("patient_id", "start_ts")
        .agg(
            *named_exprs(
                alert_ts=f"min(ts) FILTER (WHERE {is_sustained})",
                at_alert=f"min_by(value, ts) FILTER (WHERE {is_sustained})",
                lowest_before=f"min(value) FILTER (WHERE NOT {is_sustained})",
            )
        )
        .selectExpr(
            "patient_id",
            "start_ts",
            "alert_ts",
            "least(lowest_before, at_alert) AS lowest",
        )
    )


def get_labs_at_onset(
    episodes: DataFrame, labs: DataFrame, rules: StudyRules
) -> DataFrame:
    """Return the latest result per lab concept as of each episode's start, averaging results that share a timestamp."""
    concepts = F.lit(sorted({group.name for group in rules.lab_concepts}))
    onsets = episodes.select(
        "patient_id",
        F.explode(concepts).alias("concept"),
        F.col("start_ts").alias("ts"),
    )
    lab_results = labs.groupBy("patient_id", "concept", "ts").agg(
        *named_exprs(value="avg(value)")
    )
    return as_of_join(onsets, lab_results, ["patient_id", "concept"]).selectExpr(
        "patient_id",
        "ts AS start_ts",
        "concept",
        "fact.ts AS lab_ts",
        "fact.value AS value",
    )
