"""Backtest a saved model on patient records to measure warning lead time and false alarm rate."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardlens.functions.columns import named_exprs
from wardlens.functions.times import hours_between
from wardlens.models.saved import SavedModel
from wardlens.operators.cohorts import materialize_cohort
from wardlens.operators.concepts import group_records
from wardlens.operators.features import build_point_in_time_features
from wardlens.records import Records
from wardlens.sinks.versions import write_table


@dataclass(frozen=True)
class Backtest:
    """Persisted backtest results: ``scores`` per patient and timestamp, and per-patient summaries in ``patients``."""

    scores: DataFrame
    patients: DataFrame

    def shares(self) -> tuple[float | None, float | None]:
        """Return the pre-onset detection rate of positives and false alarm rate of negatives; None for an empty class."""
        detection_rate_sql = (
            "avg(IF(first_alarm_ts < onset_ts, 1, 0)) FILTER (WHERE label = 1)"
        )
        return tuple(
            self.patients.selectExpr(
                detection_rate_sql, "avg(IF(alarms > 0, 1, 0)) FILTER (WHERE label = 0)"
            ).first()
        )


def run_backtest(
    records: Records, model_dir: str, root: str, alarm_threshold: float = 0.0
) -> Backtest:
    """Score patients at every measurement time using point-in-time features, and write the results under ``root``.

    The model is not refitted. A positive patient's onset is their first low pressure, or else their last reading.
    """
    saved = SavedModel.load(records.chart.sparkSession, model_dir)
    grouped = group_records(records, saved.rules)
    features = build_point_in_time_features(
        grouped,
        materialize_cohort(grouped, saved.rules),
        saved.rules,
        ["label", "index_ts"],
    )
    onset_sql = f"IF(label = 1, index_ts + INTERVAL {saved.rules.lead_hours} HOURS, NULL) AS onset_ts"
    scored = saved.model.score_by_name(features).selectExpr(
        "patient_id", "label", onset_sql, "ts", "score"
    )
    scores = write_table(scored, f"{root}/scores")

    is_alarm = f"score > {float(alarm_threshold)!r}D"
    agg_exprs = named_exprs(
        moments="count(*)",
        alarms=f"count_if({is_alarm})",
        first_alarm_ts=f"min(ts) FILTER (WHERE {is_alarm})",
        onset_ts="max(onset_ts)",
        peak_score="max(score) FILTER (WHERE label = 0 OR ts < onset_ts)",
        last_score="max_by(score, ts)",
    )
    patients = scores.groupBy("patient_id", "label").agg(*agg_exprs)
    warning_hours = hours_between("first_alarm_ts", "onset_ts").alias("warning_hours")
    summaries = patients.select(
        *patients.drop("peak_score", "last_score").columns,
        warning_hours,
        "peak_score",
        "last_score",
    )
    return Backtest(scores, write_table(summaries, f"{root}/patients"))
