"""Cohort selection, outcome labels and the index time at which each patient's prediction is made."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.codes import is_one_of, quoted
from wardlens.functions.columns import named_exprs
from wardlens.operators.concepts import filter_pressure_readings
from wardlens.operators.episodes import find_candidate_runs, flag_sustained
from wardlens.operators.joins import Lookup
from wardlens.records import Records, union_all
from wardlens.rules import StudyRules


def get_all_patients(records: Records) -> DataFrame:
    """Return the distinct patients across all three record sets."""
    return union_all(df.select("patient_id") for df in records).distinct()


def find_patients_with_codes(diagnoses: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return the distinct pairs of ``code`` and ``patient_id`` for the given diagnosis codes."""
    return (
        diagnoses.where(is_one_of("code", codes))
        .select("code", "patient_id")
        .distinct()
    )


def restrict_to_cohort(records: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter ``records`` to the patients in ``cohort``."""
    return Lookup.store(cohort.select("patient_id")).join(records, how="left_semi")


def _find_hypotension_positives(grouped: Records, rules: StudyRules) -> DataFrame:
    """Return patients with sustained hypotension who have the precursor diagnosis but not the outcome diagnosis.

    Filtering by diagnosis first avoids sorting other patients' pressure readings.
    """
    diagnoses = grouped.diagnoses.where(
        is_one_of("code", [rules.precursor_code, rules.outcome_code])
    )
    outcomes = diagnoses.groupBy("patient_id").agg(
        *named_exprs(settled=f"bool_or(code = {quoted(rules.outcome_code)})")
    )
    at_risk = outcomes.where("NOT settled")
    pressures = restrict_to_cohort(
        filter_pressure_readings(grouped.chart, rules), at_risk
    )
    return flag_sustained(pressures, rules).where("flagged")


def is_low_pressure(rules: StudyRules) -> str:
    """Return the SQL predicate that tests whether a grouped reading is a low pressure."""
    return f"value < {float(rules.low_pressure)!r}D AND concept = {quoted(rules.pressure_concept)}"


def with_index_time(cohort: DataFrame, lead_hours: int | str) -> DataFrame:
    """Set ``index_ts``; ``lead_hours`` is a number or a column name.

    Negatives are indexed at their latest reading. Positives are indexed ``lead_hours`` before their first low
    pressure or, if they have none, before their latest reading.
    """
    positive_index_sql = (
        f"coalesce(first_low_ts, last_ts) - make_dt_interval(0, {lead_hours})"
    )
    return cohort.withColumn(
        "index_ts", F.expr(f"IF(label = 1, {positive_index_sql}, last_ts)")
    )


def build_cohort(grouped: Records, rules: StudyRules) -> DataFrame:
    """Return one row per patient with a grouped record.

    The columns are ``patient_id``, ``label``, ``reason`` (``shock_code``, ``hypotension`` or null), the timestamps
    ``last_ts``, ``first_low_ts`` and ``index_ts``, which are null for a patient who has only diagnoses, and a
    ``record_count`` that downstream joins use to choose which keys to salt. All come from one aggregation with a
    map-side combine. The records may be streaming DataFrames unless hypotension counts as the outcome.
    """
    evidence_dfs = [
        grouped.chart.selectExpr(
            "patient_id", "ts", f"IF({is_low_pressure(rules)}, ts, NULL) AS low_ts"
        ),
        grouped.labs.select("patient_id", "ts"),
        grouped.diagnoses.selectExpr(
            "patient_id",
            f"code = {quoted(rules.outcome_code)} AS coded",
            "false AS hypotensive",
        ),
    ]
    if rules.hypotension_is_outcome:
        evidence_dfs.append(
            _find_hypotension_positives(grouped, rules).selectExpr(
                "patient_id", "true AS hypotensive"
            )
        )
    agg_exprs = named_exprs(
        label="IF(bool_or(coded) OR bool_or(hypotensive), 1, 0)",
        reason="CASE WHEN bool_or(coded) THEN 'shock_code' WHEN bool_or(hypotensive) THEN 'hypotension' END",
        record_count="count(*)",
        last_ts="max(ts)",
        first_low_ts="min(low_ts)",
    )
    return with_index_time(
        union_all(evidence_dfs).groupBy("patient_id").agg(*agg_exprs), rules.lead_hours
    )


def materialize_cohort(grouped: Records, rules: StudyRules) -> Lookup:
    """Materialize the result of :func:`build_cohort` as a lookup to join with records."""
    return Lookup.store(build_cohort(grouped, rules).drop("reason"))


def build_positive_cohort(grouped: Records, rules: StudyRules) -> DataFrame:
    """Return the patients with label 1. Readings are scanned only if hypotension counts as the outcome."""
    positive_dfs = [grouped.diagnoses.where(is_one_of("code", [rules.outcome_code]))]
    if rules.hypotension_is_outcome:
        positive_dfs.append(_find_hypotension_positives(grouped, rules))
    return union_all(df.select("patient_id") for df in positive_dfs).distinct()


def build_negative_cohort(grouped: Records, rules: StudyRules) -> DataFrame:
    """Return the patients with a grouped record who are not positive."""
    return build_cohort(grouped, rules).where("label = 0").select("patient_id")


def label_records(records: DataFrame, positives: DataFrame) -> DataFrame:
    """Add ``label``: 1 for patients in ``positives``, which must have one row per patient, and 0 otherwise."""
    return (
        Lookup.store(positives.selectExpr("patient_id", "1 AS label"))
        .join(records, how="left")
        .fillna(0, ["label"])
    )


def sweep_episode_rule(
    pressures: DataFrame,
    diagnoses: DataFrame,
    rules: StudyRules,
    thresholds: Sequence[int],
    minutes: Sequence[int],
) -> DataFrame:
    """Compute the positive cohort size under each definition of sustained hypotension in a single pass.

    For each ``threshold`` and ``min_minutes``, count the flagged patients, the subset with the precursor
    diagnosis, and the total positives after adding patients with the outcome diagnosis.
    """
    episodes = find_candidate_runs(pressures, thresholds, min(minutes)).where(
        "start_ts IS NOT NULL"
    )
    matched_diagnoses = diagnoses.where(
        is_one_of("code", [rules.outcome_code, rules.precursor_code])
    )
    max_duration_exprs = {
        f"longest_{threshold}": f"max(end_ts - start_ts) FILTER (WHERE threshold = {threshold})"
        for threshold in thresholds
    }
    patients = (
        union_all([episodes, matched_diagnoses.select("patient_id", "code")])
        .groupBy("patient_id")
        .agg(
            *named_exprs(
                coded=f"bool_or(code = {quoted(rules.outcome_code)})",
                severe=f"bool_or(code = {quoted(rules.precursor_code)})",
                **max_duration_exprs,
            )
        )
    )

    def build_counts_sql(threshold: int, duration: int) -> str:
        flagged = f"`longest_{threshold}` > INTERVAL {duration} MINUTES"
        return (
            f"struct({threshold} AS threshold, {duration} AS min_minutes, count_if({flagged}) AS flagged_patients, "
            f"count_if(severe AND {flagged}) AS flagged_severe, count_if(coded OR severe AND {flagged}) AS positives)"
        )

    structs = ", ".join(
        build_counts_sql(threshold, duration)
        for threshold, duration in product(thresholds, minutes)
    )
    return patients.selectExpr(f"array({structs}) AS sweep").selectExpr("inline(sweep)")
