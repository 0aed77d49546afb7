"""Named features per patient: diagnosis counts, lab means, and chart means over the hours before the index time.

Unless noted otherwise, functions take grouped records and a cohort from
:func:`wardlens.operators.cohorts.materialize_cohort`.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.codes import is_one_of, quoted
from wardlens.functions.columns import named_exprs
from wardlens.functions.times import hours_between
from wardlens.operators.cohorts import with_index_time
from wardlens.operators.concepts import is_valid_reading
from wardlens.operators.joins import Lookup
from wardlens.operators.trailing import (
    compute_running_sums,
    assign_time_blocks,
    compute_trailing_aggregates,
)
from wardlens.operators.vectors import PatientFeatures
from wardlens.records import Records, union_all
from wardlens.rules import CodeGroup, StudyRules
from wardlens.runtime import materialize


def filter_to_observation_window(
    readings: DataFrame, cohort: Lookup, lookback_hours: int
) -> DataFrame:
    """Join readings to the cohort and keep those within ``lookback_hours`` before the index time, inclusive."""
    return filter_up_to_index_time(readings, cohort).where(
        f"ts >= index_ts - INTERVAL {lookback_hours} HOURS"
    )


def filter_up_to_index_time(readings: DataFrame, cohort: Lookup) -> DataFrame:
    """Join readings to the cohort and keep all those at or before the patient's index time."""
    return cohort.join(readings).where("ts <= index_ts")


def count_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Count each patient's diagnoses per group, returned as ``feature`` and ``value``."""
    return diagnoses.groupBy("patient_id", F.expr("concept AS feature")).agg(
        *named_exprs(value="double(count(*))")
    )


def compute_concept_means(
    readings: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean ``value`` and the number of ``readings`` per patient, ``extra_cols`` and ``feature``."""
    by_feature = readings.groupBy(
        "patient_id", *extra_cols, F.expr("concept AS feature")
    )
    return by_feature.agg(*named_exprs(value="avg(value)", readings="count(*)"))


def build_code_features(
    records: Records, cohort: Lookup, lookback_hours: int
) -> DataFrame:
    """Build a long-format table with one ``feature`` per code in the ungrouped ``records``, e.g. ``lab:51006``."""

    def with_code_concept(df: DataFrame, prefix: str) -> DataFrame:
        return df.where("code != ''").selectExpr("*", f"'{prefix}:' || code AS concept")

    chart = filter_to_observation_window(
        with_code_concept(records.chart, "chart").where(is_valid_reading()),
        cohort,
        lookback_hours,
    )
    means = compute_concept_means(
        union_all(
            [chart, with_code_concept(records.labs, "lab").where(is_valid_reading())]
        )
    )
    return union_all(
        [
            means.drop("readings"),
            count_diagnoses(with_code_concept(records.diagnoses, "diagnosis")),
        ]
    )


def _exclude_label_diagnoses(diagnoses: DataFrame, rules: StudyRules) -> DataFrame:
    label_codes = (
        ()
        if rules.label_codes_are_features
        else (rules.outcome_code, rules.precursor_code)
    )
    return diagnoses.where(~is_one_of("code", label_codes))


def _select_observations(
    records: Records, cohort: Lookup, rules: StudyRules
) -> list[DataFrame]:
    """Select the chart readings, lab results and diagnoses that the rules allow as feature inputs."""
    chart, labs, diagnoses = records
    if rules.labs_end_at_index:
        labs = filter_up_to_index_time(labs, cohort)
    diagnoses = _exclude_label_diagnoses(diagnoses, rules)
    return [
        filter_to_observation_window(chart, cohort, rules.lookback_hours),
        labs,
        diagnoses.selectExpr("*", "1D AS value"),
    ]


def aggregate_features(
    observations: Sequence[DataFrame],
    cohort: Lookup,
    rules: StudyRules,
    keys: Sequence[str],
    extra_cols: Sequence[str],
) -> PatientFeatures:
    """Compute all features in one aggregation, reduced map-side to one row per patient before the shuffle."""
    count_features = {group.name for group in rules.diagnosis_groups}
    values_sql = ", ".join(
        f"{'sum' if name in count_features else 'avg'}(value) FILTER (WHERE concept = {quoted(name)})"
        for name in rules.feature_names
    )
    inputs = [df.select(*keys, "concept", "value") for df in observations]
    if extra_cols:
        inputs.append(cohort.rows.select(*keys, *extra_cols))
    aggs = named_exprs(
        **{name: f"max({name})" for name in extra_cols},
        feature_values=f"array({values_sql})",
        used="count(value)",
    )
    features = union_all(inputs).groupBy(*keys).agg(*aggs)
    return PatientFeatures(features.where("used > 0").drop("used"), rules.feature_names)


def build_patient_features(
    records: Records, cohort: Lookup, rules: StudyRules, extra_cols: Sequence[str] = ()
) -> PatientFeatures:
    """Build features for every patient who has at least one, including the cohort columns in ``extra_cols``."""
    return aggregate_features(
        _select_observations(records, cohort, rules),
        cohort,
        rules,
        ["patient_id"],
        extra_cols,
    )


def build_features_by_lead(
    records: Records, cohort: DataFrame, rules: StudyRules, leads: Sequence[int]
) -> PatientFeatures:
    """Build labelled features per patient and ``lead_hours`` value in a single pass over the records."""
    exploded_leads = F.explode(F.lit(sorted(set(leads))))

    def with_lead_hours(df: DataFrame) -> DataFrame:
        return (
            df
            if "lead_hours" in df.columns
            else df.withColumn("lead_hours", exploded_leads)
        )

    cohort_by_lead = Lookup.store(
        with_index_time(with_lead_hours(cohort), "lead_hours")
    )
    observations = [
        with_lead_hours(df)
        for df in _select_observations(records, cohort_by_lead, rules)
    ]
    return aggregate_features(
        observations, cohort_by_lead, rules, ["patient_id", "lead_hours"], ["label"]
    )


def build_point_in_time_features(
    records: Records, cohort: Lookup, rules: StudyRules, extra_cols: Sequence[str] = ()
) -> PatientFeatures:
    """Build each patient's features as of every reading timestamp ``ts``, without using later readings.

    Chart means cover the lookback window and lab means are cumulative. Diagnoses have no timestamp, so they are always
    included. Both means use running sums within time blocks, so the cost is linear and long stays span multiple tasks.
    """
    feature_index = {name: i for i, name in enumerate(rules.feature_names)}

    def build_sum_count_exprs(groups: Sequence[CodeGroup]) -> dict[str, str]:
        return {
            f"{agg_func}_{feature_index[group.name]}": f"{agg_func}(value) FILTER (WHERE concept = {quoted(group.name)})"
            for group, agg_func in product(groups, ("sum", "count"))
        }

    def build_feature_expr(name: str) -> str:
        is_diagnosis = any(group.name == name for group in rules.diagnosis_groups)
        return (
            f"coded[{quoted(name)}]"
            if is_diagnosis
            else f"try_divide(sum_{feature_index[name]}, count_{feature_index[name]})"
        )

    chart_aggs = build_sum_count_exprs(rules.chart_concepts)
    lab_aggs = build_sum_count_exprs(rules.lab_concepts)
    totals_per_ts = materialize(
        records.readings.groupBy("patient_id", "ts").agg(
            *named_exprs(**chart_aggs, **lab_aggs)
        )
    )
    row_count = totals_per_ts.count()
    running_sums = compute_running_sums(
        totals_per_ts, ["patient_id"], list(lab_aggs), rules.lookback_hours, row_count
    )
    trailing_sums = compute_trailing_aggregates(
        assign_time_blocks(running_sums, rules.lookback_hours),
        ["patient_id"],
        dict.fromkeys(chart_aggs, "sum"),
        2 * row_count,
    )
    diagnosis_counts = count_diagnoses(
        _exclude_label_diagnoses(records.diagnoses, rules)
    ).groupBy("patient_id")
    diagnosis_maps = diagnosis_counts.agg(
        *named_exprs(coded="map_from_entries(collect_list(struct(feature, value)))")
    )
    joined = Lookup.store(cohort.rows.join(diagnosis_maps, "patient_id", "left")).join(
        trailing_sums
    )
    values_sql = (
        f"array({', '.join(map(build_feature_expr, feature_index))}) AS feature_values"
    )
    return PatientFeatures(
        joined.selectExpr("patient_id", *extra_cols, "ts", values_sql),
        rules.feature_names,
    )


def get_last_known_values(readings: DataFrame, cohort: Lookup) -> DataFrame:
    """Return the latest ``ts``, ``value`` and ``age_hours`` per patient and concept as of the index time.

    Readings tied on the latest timestamp are averaged. Spark applies the rank filter before the shuffle, so each task
    emits only its own latest readings.
    """
    keys = ("patient_id", "label", "index_ts", "concept")
    candidates = (
        filter_up_to_index_time(readings, cohort)
        .selectExpr(*keys, "ts", "value", "spark_partition_id() AS task")
        .selectExpr(
            "*",
            "rank() OVER (PARTITION BY patient_id, concept, task ORDER BY ts DESC) AS recency",
        )
        .where("recency = 1")
        .groupBy(*keys, "ts")
        .agg(*named_exprs(value="avg(value)"))
    )
    latest = candidates.groupBy(*keys).agg(
        *named_exprs(ts="max(ts)", value="max_by(value, ts)")
    )
    return latest.withColumn("age_hours", hours_between("ts", "index_ts")).drop(
        "index_ts"
    )


def sweep_windows(
    chart: DataFrame, cohort: Lookup, leads: Sequence[int], lookbacks: Sequence[int]
) -> DataFrame:
    """Compute chart means for every combination of ``lead_hours`` and ``lookback_hours``.

    Readings are joined once over the time range covering all windows, and each window is a filtered aggregate of that
    join. Rows are exploded only after aggregating to one per patient and concept.
    """
    span_hours = max(leads) + max(lookbacks)
    readings = filter_to_observation_window(
        chart, replace(cohort, rows=with_index_time(cohort.rows, 0)), span_hours
    ).selectExpr(
        "patient_id", "concept AS feature", "label", "value", "index_ts - ts AS age"
    )

    def build_window_agg(lead: int, lookback: int) -> str:
        offset = f"IF(label = 1, INTERVAL {lead} HOURS, INTERVAL 0 HOURS)"
        window_filter = f"FILTER (WHERE age >= {offset} AND age <= {offset} + INTERVAL {lookback} HOURS)"
        return (
            f"struct({lead} AS lead_hours, {lookback} AS lookback_hours, "
            f"sum(value) {window_filter} AS total, count(*) {window_filter} AS readings)"
        )

    window_aggs = ", ".join(
        build_window_agg(lead, lookback) for lead, lookback in product(leads, lookbacks)
    )
    return (
        readings.groupBy("patient_id", "feature")
        .agg(*named_exprs(windows=f"array({window_aggs})"))
        .selectExpr("patient_id", "feature", "inline(windows)")
        .where("readings > 0")
        .selectExpr(
            "lead_hours",
            "lookback_hours",
            "patient_id",
            "feature",
            "total / readings AS value",
            "readings",
        )
    )


def compute_hourly_trajectory(readings: DataFrame) -> DataFrame:
    """Average the per-patient hourly means by label, concept and whole ``hours_before`` the index time.

    ``readings`` is an observation window. Patients are weighted equally, regardless of how often they were measured.
    """
    return (
        readings.selectExpr(
            "*", "int((index_ts - ts) DIV INTERVAL 1 HOUR) AS hours_before"
        )
        .groupBy("label", "concept", "hours_before", "patient_id")
        .agg(*named_exprs(readings="count(*)", value="avg(value)"))
        .groupBy("label", "concept", "hours_before")
        .agg(
            *named_exprs(
                readings="sum(readings)", patients="count(*)", mean_value="avg(value)"
            )
        )
    )
