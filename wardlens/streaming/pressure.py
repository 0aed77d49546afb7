"""Streaming hypotension jobs. Both store their input history and recompute only the results a batch can affect."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.concepts import group_readings, filter_pressure_readings
from wardlens.operators.trailing import build_lab_hypotension_blocks, labs_after_lows
from wardlens.plans.history import AlertLog
from wardlens.records import union_all
from wardlens.rules import ORIGINAL, StudyRules
from wardlens.sinks.batches import AppendTable
from wardlens.streaming.job import StreamJob, UpsertJob


class HypotensionAlerts(StreamJob):
    """Maintains one alert per sustained hypotension episode. Late readings can create, update or retract alerts."""

    def __init__(
        self, spark: SparkSession, root: str, rules: StudyRules = ORIGINAL
    ) -> None:
        super().__init__(spark, root, rules)
        self.log = AlertLog(spark, root, rules)

    def prepare(self, chart_df: DataFrame) -> DataFrame:
        readings_df = group_readings(chart_df, self.rules.chart_concepts)
        return filter_pressure_readings(readings_df, self.rules).select(
            "patient_id", "ts", "value"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.append(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.log.alerts.read().drop("batch_id")


class LabsAfterLowPressure(UpsertJob):
    """Finds lab results drawn within ``window_hours`` after a low pressure reading, regardless of arrival order.

    A stream-stream join would emit every matching pair of lab result and low reading. Instead, both streams are stored
    in self-contained blocks of one patient and a few hours, and only the blocks affected by a batch are recomputed.
    """

    keys = ("row_id",)
    window_hours = 6

    def __init__(
        self, spark: SparkSession, root: str, rules: StudyRules = ORIGINAL
    ) -> None:
        super().__init__(spark, root, rules)
        self.blocks = AppendTable(spark, f"{root}/blocks", ["block", "patient_id"])

    def prepare(self, chart_df: DataFrame, labs_df: DataFrame) -> DataFrame:
        pressures_df = filter_pressure_readings(
            group_readings(chart_df, self.rules.chart_concepts), self.rules
        )
        lab_results_df = group_readings(labs_df, self.rules.lab_concepts)
        return union_all(
            [
                pressures_df.selectExpr("'chart' AS kind", "*"),
                lab_results_df.selectExpr("'lab' AS kind", "*"),
            ]
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lab_results_df = batch_df.where("kind = 'lab'")
        pressures_df = batch_df.where("kind = 'chart'")
        self.blocks.append(
            batch_id,
            build_lab_hypotension_blocks(
                lab_results_df, pressures_df, self.rules, self.window_hours
            ),
        )
        self.result.upsert(batch_id, labs_after_lows(self.blocks.touched()))
