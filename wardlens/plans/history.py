"""Persisted state for incremental jobs, laid out so that a batch rereads only the readings it can affect.

Readings are partitioned by time. A separate narrow table holds mergeable per-patient summaries, which also track
the days and batches in which a patient has readings. Each batch scans those summaries to prune its reads to the
partitions and days that overlap its patients' windows or episodes.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.codes import is_one_of, quoted
from wardlens.functions.columns import named_exprs
from wardlens.functions.times import time_bucket
from wardlens.operators.cohorts import is_low_pressure, with_index_time
from wardlens.operators.concepts import group_records, filter_pressure_readings
from wardlens.operators.episodes import build_episode_alerts
from wardlens.operators.features import (
    aggregate_features,
    filter_to_observation_window,
    filter_up_to_index_time,
)
from wardlens.operators.joins import Lookup
from wardlens.operators.vectors import PatientFeatures
from wardlens.records import Records, union_all
from wardlens.rules import StudyRules
from wardlens.runtime import collect_bounded, materialize
from wardlens.sinks.batches import AppendTable, KeyedTable
from wardlens.sinks.files import list_names, write_text

DAYS_PER_PARTITION = 32
# A batch often touches few partitions, so buckets parallelize the write. Rows with no timestamp are bucketed by patient.
BUCKETS_PER_PARTITION = 8
BUCKET_EXPR = f"pmod(coalesce(day DIV {DAYS_PER_PARTITION // BUCKETS_PER_PARTITION}, hash(patient_id)), {BUCKETS_PER_PARTITION})"
# The partition count grows with the date range and the logarithm of the batch count, not with the row count.
PARTITION_LIMIT = 1_000_000
LOOKBACKS = "lookback_hours"


def select_history_rows(entries: Records, rules: StudyRules) -> DataFrame:
    """Select the rows and columns that :class:`FeatureHistory` needs from batch or streaming entries."""
    return (
        group_records(entries, rules)
        .stacked()
        .select("kind", "patient_id", "code", "concept", "ts", "value")
    )


class History:
    """Rows with a ``patient_id`` and timestamp ``ts``, appended in numbered batches, plus per-patient summaries.

    Each of the ``measures`` pairs an aggregate (``sum``, ``min``, ``max`` or ``collect_set``) with a SQL expression.
    """

    def __init__(
        self, spark: SparkSession, root: str, **measures: tuple[str, str]
    ) -> None:
        self.spark = spark
        self.measures = {
            "record_count": ("sum", "1"),
            "days": ("collect_set", "day"),
            "first_batch": ("min", "batch_id"),
            "last_batch": ("max", "batch_id"),
            **measures,
        }
        self.sets = {
            name: expr
            for name, (function, expr) in self.measures.items()
            if function == "collect_set"
        }
        period_sql = f"day DIV {DAYS_PER_PARTITION}"
        self.records = AppendTable(
            spark, f"{root}/records", ["day"], period=period_sql, portion=BUCKET_EXPR
        )
        self.summaries = AppendTable(
            spark, f"{root}/summaries", ["patient_id"], self.merged
        )
        self._touched: dict[int, DataFrame] = {}

    def append(self, batch_id: int, batch_df: DataFrame) -> None:
        """Append a batch and its summaries idempotently, skipping whichever is already written."""
        self._store(batch_id, batch_df)
        self._summarize(batch_id, self._totals(batch_id, self.records.newest_rows()))

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        self.records.append(batch_id, batch_df.withColumn("day", time_bucket("ts", 24)))

    def _totals(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Aggregate the scalar measures per patient. Including any ``collect_set`` would make Spark sort the whole batch."""
        agg_exprs = {
            name: f"{function}({expr})"
            for name, (function, expr) in self.measures.items()
            if name not in self.sets
        }
        return (
            batch_df.selectExpr("*", f"{batch_id}L AS batch_id")
            .groupBy("patient_id")
            .agg(*named_exprs(**agg_exprs))
        )

    def _summarize(self, batch_id: int, totals: DataFrame) -> None:
        """Write the latest batch's ``totals`` along with the set measures, computed from its deduplicated values."""
        # Deduplicate with an aggregate: Spark would optimize away a plain DISTINCT before collect_set and sort all rows.
        value_exprs = named_exprs(
            **{f"{name}_value": expr for name, expr in self.sets.items()}
        )
        by_value = self.records.newest_rows().groupBy("patient_id", *value_exprs)
        distinct_values = by_value.agg(
            *named_exprs(**{name: f"max({expr})" for name, expr in self.sets.items()})
        )
        sets = distinct_values.groupBy("patient_id").agg(
            *named_exprs(**{name: f"collect_set({name})" for name in self.sets})
        )
        self.summaries.append(
            batch_id,
            totals.join(sets, "patient_id", "left").select(
                "patient_id", *self.measures
            ),
        )

    def touched(self) -> DataFrame:
        """Return all summaries for the patients in the latest batch."""
        latest_batch_id = self.summaries.last_batch
        if latest_batch_id not in self._touched:
            self._touched = {latest_batch_id: materialize(self.summaries.touched())}
        return self._touched[latest_batch_id]

    def merged(self, summaries: DataFrame) -> DataFrame:
        """Merge the summaries into one row per patient."""
        merge_exprs = {
            name: (
                f"array_distinct(flatten(collect_list({name})))"
                if function == "collect_set"
                else f"{function}({name})"
            )
            for name, (function, _) in self.measures.items()
        }
        return summaries.groupBy("patient_id").agg(*named_exprs(**merge_exprs))

    def read_days(self, summaries: DataFrame, day_ranges: DataFrame) -> DataFrame:
        """Read stored rows covering each patient's ``first_day`` through ``last_day`` in ``day_ranges``.

        A null bound means unbounded. The result also includes other patients' rows from the same partition and day.
        """
        versions = self.records.folder.live()
        overlaps_sql = ", ".join(
            f"first_batch <= {version.last} AND last_batch >= {version.first}"
            for version in versions
        )
        required_partitions = (
            summaries.join(
                day_ranges.select("patient_id", "first_day", "last_day"), "patient_id"
            )
            .selectExpr(
                "first_day",
                "last_day",
                "explode(days) AS day",
                f"posexplode(array({overlaps_sql})) AS (place, held)",
            )
            .where(
                "held AND day BETWEEN coalesce(first_day, day) AND coalesce(last_day, day)"
            )
            .groupBy("place", F.expr(f"day DIV {DAYS_PER_PARTITION} AS period"))
            .agg(*named_exprs(days="collect_set(day)"))
        )
        partitions = collect_bounded(
            required_partitions, PARTITION_LIMIT, "folders of readings"
        )
        paths = (
            f"{self.records.folder.path(versions[partition.place])}/period={partition.period}"
            for partition in partitions
        )
        df = self.spark.read.schema(self.records.newest_rows().schema).parquet(*paths)
        return df.where(
            is_one_of(
                "day",
                sorted({day for partition in partitions for day in partition.days}),
            )
        )


class AlertLog:
    """Maintains ``alerts`` for all sustained episodes in the pressure readings appended so far.

    A late reading can start, extend or split an episode anywhere in a patient's history, but no episode spans a
    recovery. Alerts are therefore recomputed only between the last recovery before a patient's new readings and the
    first one after them, and stale alerts in that range are deleted.
    """

    def __init__(self, spark: SparkSession, root: str, rules: StudyRules) -> None:
        self.rules = rules
        self.is_recovery = f"value > {float(rules.low_pressure)!r}D"
        self.pressures = History(
            spark,
            root,
            recovery_days=("collect_set", f"IF({self.is_recovery}, day, NULL)"),
        )
        self.alerts = KeyedTable(spark, f"{root}/result", ["patient_id", "start_ts"])

    def append(self, batch_id: int, pressures: DataFrame) -> None:
        if batch_id <= self.alerts.last_batch:
            return
        self.pressures.append(batch_id, pressures.select("patient_id", "ts", "value"))
        if self.alerts.last_batch < 0:
            self.alerts.upsert(
                batch_id,
                build_episode_alerts(self.pressures.records.read(), self.rules),
            )
            return
        nearby_readings, bounds = self._around_new_readings()

        def filter_to_affected_range(df: DataFrame, ts_col: str) -> DataFrame:
            return bounds.join(df).where(
                f"({ts_col} <= settled_ts OR {ts_col} > resumed_ts) IS NOT TRUE"
            )

        alerts = build_episode_alerts(
            filter_to_affected_range(nearby_readings, "ts"), self.rules
        )
        self.alerts.upsert(
            batch_id,
            alerts,
            stale=filter_to_affected_range(self.alerts.read(bounds), "start_ts"),
        )

    def _around_new_readings(self) -> tuple[DataFrame, Lookup]:
        """Return the pressure readings around the latest batch and each patient's bounding recovery times, if any."""
        summaries = self.pressures.touched()
        batch_range_exprs = named_exprs(
            first_new="min(ts)",
            last_new="max(ts)",
            first_new_day="min(day)",
            last_new_day="max(day)",
        )
        batch_ranges = (
            self.pressures.records.newest_rows()
            .groupBy("patient_id")
            .agg(*batch_range_exprs)
        )
        day_range_exprs = named_exprs(
            first_day="array_max(filter(recovery_days, day -> day < first_new_day))",
            last_day="array_min(filter(recovery_days, day -> day > last_new_day))",
        )
        patients = self.pressures.merged(summaries).join(batch_ranges, "patient_id")
        day_ranges = Lookup.store(
            patients.select(
                "patient_id", "record_count", "first_new", "last_new", *day_range_exprs
            )
        )
        readings = day_ranges.join(self.pressures.read_days(summaries, day_ranges.rows))
        readings = readings.where(
            "day BETWEEN coalesce(first_day, day) AND coalesce(last_day, day)"
        )
        nearby_readings = materialize(
            readings.selectExpr(
                "patient_id",
                "ts",
                "value",
                "ts < first_new AS earlier",
                "ts > last_new AS later",
            )
        )
        recovery_exprs = named_exprs(
            settled_ts=f"max(ts) FILTER (WHERE earlier AND {self.is_recovery})",
            resumed_ts=f"min(ts) FILTER (WHERE later AND {self.is_recovery})",
            record_count="count(*)",
        )
        return nearby_readings, Lookup.store(
            nearby_readings.groupBy("patient_id").agg(*recovery_exprs)
        )


class FeatureHistory(History):
    """A history of :func:`select_history_rows` output, yielding the same labels, index times and features as a batch study.

    Diagnosis counts and lab means come from the summaries alone. Readings are reread for the observation window, and
    lab results are reread when the index time cuts some of them off. Episodes are tracked only while they determine
    a label: from a patient's precursor diagnosis until their outcome diagnosis.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: StudyRules,
        **measures: tuple[str, str],
    ) -> None:
        self.rules = rules
        self.episodes = (
            AlertLog(spark, f"{root}/episodes", rules)
            if rules.hypotension_is_outcome
            else None
        )
        self.lab_names = sorted({group.name for group in rules.lab_concepts})
        self.summed_names = [
            *self.lab_names,
            *sorted({group.name for group in rules.diagnosis_groups}),
        ]

        is_outcome = f"kind = 'diagnosis' AND code = {quoted(rules.outcome_code)}"
        is_precursor = f"kind = 'diagnosis' AND code = {quoted(rules.precursor_code)}"
        is_feature = (
            "true"
            if rules.label_codes_are_features
            else f"NOT ({is_outcome} OR {is_precursor})"
        )
        for index, name in enumerate(self.summed_names):
            measures[f"count_{index}"] = (
                "sum",
                f"IF(concept = {quoted(name)} AND {is_feature}, 1, NULL)",
            )
            if name in self.lab_names:
                measures[f"total_{index}"] = (
                    "sum",
                    f"IF(concept = {quoted(name)}, value, NULL)",
                )
        if self.episodes:
            measures["precursor_batch"] = ("min", f"IF({is_precursor}, batch_id, NULL)")
        super().__init__(
            spark,
            root,
            last_ts=("max", "ts"),
            last_lab_ts=("max", "IF(kind = 'lab', ts, NULL)"),
            first_low_ts=("min", f"IF({is_low_pressure(rules)}, ts, NULL)"),
            has_outcome=("max", is_outcome),
            has_precursor=("max", is_precursor),
            **measures,
        )

    def append(self, batch_id: int, batch_df: DataFrame) -> None:
        super().append(batch_id, batch_df)
        if self.episodes:
            self.episodes.append(
                batch_id,
                filter_pressure_readings(self._deciding_rows(batch_id), self.rules),
            )

    def _deciding_rows(self, batch_id: int) -> DataFrame:
        """Return new rows for patients whose label depends on episodes, backfilling all rows for those newly at risk."""
        summaries = self.touched()
        at_risk = self.merged(summaries).where("has_precursor AND NOT has_outcome")
        needs_backfill = (
            f"precursor_batch <=> {batch_id} AND first_batch < {batch_id} AS behind"
        )
        patients = Lookup.store(
            at_risk.selectExpr("patient_id", "record_count", needs_backfill)
        )
        new_rows = patients.join(self.records.newest_rows()).where("NOT behind")
        if len(self.records.folder.published) == 1:
            return new_rows
        day_ranges = patients.rows.where("behind").select(
            "*", *named_exprs(first_day="bigint(NULL)", last_day="bigint(NULL)")
        )
        return union_all(
            [
                new_rows,
                patients.join(self.read_days(summaries, day_ranges)).where("behind"),
            ]
        )

    def cohort(self, summaries: DataFrame) -> Lookup:
        """Merge the summaries, drop the set measures, and add each patient's ``label`` and ``index_ts``."""
        patients = self.merged(summaries).drop(*self.sets)
        is_positive = "has_outcome"
        if self.episodes:
            at_risk = Lookup.store(
                summaries.where("has_precursor").select("patient_id").distinct()
            )
            alerted = (
                self.episodes.alerts.read(at_risk)
                .selectExpr("patient_id", "true AS hypotensive")
                .distinct()
            )
            patients = patients.join(alerted, "patient_id", "left")
            is_positive = "has_outcome OR hypotensive"
        labelled = patients.withColumn("label", F.expr(f"IF({is_positive}, 1, 0)"))
        return Lookup.store(with_index_time(labelled, self.rules.lead_hours))

    def features(
        self, summaries: DataFrame, cohort: Lookup, passthrough_cols: Sequence[str] = ()
    ) -> PatientFeatures:
        """Compute features for a ``cohort`` of merged summaries with an ``index_ts``, keeping its ``passthrough_cols``."""
        has_truncated_labs = (
            "coalesce(last_lab_ts > index_ts, false)"
            if self.rules.labs_end_at_index
            else "false"
        )
        window_start = f"index_ts - INTERVAL {self.rules.lookback_hours} HOURS"
        day_range_exprs = {
            "first_day": time_bucket(
                f"IF({has_truncated_labs}, NULL, {window_start})", 24
            ),
            "last_day": time_bucket("index_ts", 24),
        }
        indexed_patients = cohort.rows.where("index_ts IS NOT NULL")
        index_times = indexed_patients.select(
            "patient_id", "record_count", "index_ts", "last_lab_ts"
        )
        # This narrow projection can still be broadcast long after the full summaries have become too large.
        index_lookup = (
            replace(cohort, rows=index_times)
            if cohort.small
            else Lookup.store(index_times)
        )
        candidate_rows = self.read_days(
            summaries, index_lookup.rows.withColumns(day_range_exprs)
        )
        readings = filter_up_to_index_time(candidate_rows, index_lookup).where(
            f"IF(kind = 'chart', ts >= {window_start}, {has_truncated_labs})"
        )

        def build_summary_struct(index: int, name: str) -> str:
            mean_sql = f"IF({has_truncated_labs}, NULL, total_{index} / count_{index})"
            value_sql = mean_sql if name in self.lab_names else f"double(count_{index})"
            return f"struct({quoted(name)} AS concept, {value_sql} AS value)"

        structs_sql = ", ".join(
            build_summary_struct(index, name)
            for index, name in enumerate(self.summed_names)
        )
        summary_values = cohort.rows.selectExpr(
            "patient_id", f"inline(array({structs_sql}))"
        ).where("value IS NOT NULL")
        return aggregate_features(
            [readings, summary_values],
            cohort,
            self.rules,
            ["patient_id"],
            passthrough_cols,
        )


class LatestHistory(FeatureHistory):
    """A history for features as of each patient's latest reading. It produces no labels, so it tracks no episodes.

    The latest timestamp never decreases, so a chart reading older than its own batch's lookback window cannot fall in
    any future window. Such readings, like lab results and diagnoses, are included in the summaries but not stored.
    The history therefore cannot be resumed with a longer lookback.
    """

    def __init__(self, spark: SparkSession, root: str, rules: StudyRules) -> None:
        super().__init__(spark, root, replace(rules, hypotension_is_outcome=False))
        self._lookbacks = f"{root}/{LOOKBACKS}"
        if any(
            int(hours) < rules.lookback_hours
            for hours in list_names(spark, self._lookbacks)
        ):
            raise ValueError(
                f"{root} was filled for a shorter look-back, so replay the feeds into a new folder"
            )

    def append(self, batch_id: int, batch_df: DataFrame) -> None:
        hours = self.rules.lookback_hours
        if str(hours) not in list_names(self.spark, self._lookbacks):
            write_text(self.spark, f"{self._lookbacks}/{hours}", "")
        totals = materialize(self._totals(batch_id, batch_df))
        patients_with_readings = totals.where("last_ts IS NOT NULL")
        index_lookup = Lookup.store(
            patients_with_readings.selectExpr(
                "patient_id", "record_count", "last_ts AS index_ts"
            )
        )
        self._store(
            batch_id,
            filter_to_observation_window(
                batch_df.where("kind = 'chart'"), index_lookup, hours
            ).select(*batch_df.columns),
        )
        self._summarize(batch_id, totals)

    def latest_features(self) -> PatientFeatures:
        """Compute features for the latest batch's patients with a reading, using their last timestamp as ``index_ts``."""
        summaries = self.touched()
        patients_with_readings = (
            self.merged(summaries).drop(*self.sets).where("last_ts IS NOT NULL")
        )
        return self.features(
            summaries,
            Lookup.store(patients_with_readings.selectExpr("*", "last_ts AS index_ts")),
            ["index_ts"],
        )
