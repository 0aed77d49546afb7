"""Streaming aggregations. Rows are pre-aggregated before each shuffle, and each batch writes only changed keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import named_exprs
from wardlens.functions.times import time_bucket
from wardlens.operators.cohorts import build_cohort
from wardlens.operators.concepts import group_readings, group_records
from wardlens.records import Records
from wardlens.rules import ORIGINAL, StudyRules
from wardlens.sinks.batches import AppendTable
from wardlens.streaming.job import UpsertJob


class HourlyVitals(UpsertJob):
    """Computes the count, mean, minimum and maximum per patient, concept and clock hour.

    Redelivered rows are deduplicated by ``row_id``, even months later. A streaming ``dropDuplicates`` would keep
    every ID in state indefinitely and shuffle all duplicates of a row to one task. Since duplicates fall in the same
    hour, the job instead stores the readings and re-aggregates only the hours affected by each batch.
    """

    keys = ("patient_id", "concept", "hour_ts")

    def __init__(
        self, spark: SparkSession, root: str, rules: StudyRules = ORIGINAL
    ) -> None:
        super().__init__(spark, root, rules)
        self.readings = AppendTable(
            spark, f"{root}/readings", ["day", "hour_ts", "patient_id"]
        )

    def prepare(self, chart_df: DataFrame) -> DataFrame:
        return (
            group_readings(chart_df, self.rules.chart_concepts)
            .select(
                F.window("ts", "1 hour")["start"].alias("hour_ts"),
                "patient_id",
                "concept",
                "row_id",
                "value",
            )
            .withColumn("day", time_bucket("hour_ts", 24))
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.append(batch_id, batch_df)
        agg_exprs = named_exprs(
            readings="count(*)",
            mean_value="avg(value)",
            lowest="min(value)",
            highest="max(value)",
        )
        self.result.upsert(
            batch_id,
            self.readings.touched()
            .drop("day")
            .distinct()
            .groupBy(*self.keys)
            .agg(*agg_exprs),
        )


class WindowMeans(UpsertJob):
    """Computes the mean per patient, concept and ``window_end`` over a lookback window that slides every six hours."""

    keys = ("patient_id", "concept", "window_end")
    renewal_hours = 6

    def prepare(self, chart_df: DataFrame) -> DataFrame:
        window = F.window(
            "ts", f"{self.rules.lookback_hours} hours", f"{self.renewal_hours} hours"
        )
        return (
            group_readings(chart_df, self.rules.chart_concepts)
            .groupBy("patient_id", "concept", window)
            .agg(*named_exprs(readings="count(*)", value="avg(value)"))
            .selectExpr(
                "patient_id", "concept", "window.end AS window_end", "readings", "value"
            )
        )


class IndexTimes(UpsertJob):
    """Tracks labels and index times from three streams in any arrival order. State is one small row per patient."""

    keys = ("patient_id",)

    def prepare(
        self, chart_df: DataFrame, labs_df: DataFrame, diagnoses_df: DataFrame
    ) -> DataFrame:
        if self.rules.hypotension_is_outcome:
            raise ValueError(
                "labels that depend on episodes cannot be kept by a running aggregate"
            )
        cohort_df = build_cohort(
            group_records(Records(chart_df, labs_df, diagnoses_df), self.rules),
            self.rules,
        )
        return cohort_df.select(
            "patient_id", "label", "first_low_ts", "last_ts", "index_ts"
        )
