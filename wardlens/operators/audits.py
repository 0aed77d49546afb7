"""Data quality and study design audits, to run before relying on the study's results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.codes import group_name, string_array_sql
from wardlens.functions.columns import named_exprs
from wardlens.functions.text import is_finite
from wardlens.operators.census import collect_block_stats
from wardlens.operators.concepts import is_valid_reading
from wardlens.operators.joins import Lookup
from wardlens.records import Records, union_all
from wardlens.rules import CodeGroup
from wardlens.runtime import get_shuffle_partitions

STAGES = ("recorded", "mapped", "indexed", "observed")

# Target entries per task, and the maximum entries per patient-day that may be shuffled without partial aggregation.
ENTRIES_PER_TASK = 150_000
LARGEST_DAY = 50_000


def cohort_attrition(
    entries: Records, cohort: DataFrame, observed: DataFrame
) -> DataFrame:
    """Count the patients and positives that reach each stage of the study, and the patients dropped at each stage.

    The stages are: any entry at all, a grouped record, an index time, and a reading in ``observed``.
    """
    stage_dfs = [
        *(df.selectExpr("patient_id", "1 AS stage") for df in entries),
        cohort.selectExpr("patient_id", "IF(index_ts IS NULL, 2, 3) AS stage", "label"),
        observed.selectExpr("patient_id", "4 AS stage"),
    ]
    patients = (
        union_all(stage_dfs)
        .groupBy("patient_id")
        .agg(*named_exprs(reached="max(stage)", label="max(label)"))
    )
    stage_structs = ", ".join(
        f"struct({stage} AS stage, '{name}' AS stage_name, count_if(reached >= {stage}) AS patients, "
        f"count_if(reached >= {stage} AND label = 1) AS positives, count_if(reached = {stage - 1}) AS lost)"
        for stage, name in enumerate(STAGES, start=1)
    )
    return patients.selectExpr(f"array({stage_structs}) AS stages").selectExpr(
        "inline(stages)"
    )


def audit_code_coverage(
    entries: DataFrame, allow_list: DataFrame, concepts: Sequence[CodeGroup]
) -> DataFrame:
    """Return usage counts, allow-list membership and the concept of each code in ``entries`` or ``allow_list``."""
    usage = (
        entries.where("code IS NOT NULL")
        .groupBy("code", "patient_id")
        .agg(
            *named_exprs(entries="count(*)", listed="false"),
            F.count_if(is_valid_reading()).alias("readings"),
        )
    )
    allowed = allow_list.selectExpr(
        "code", "0L AS entries", "0L AS readings", "true AS listed"
    )
    totals = named_exprs(
        entries="sum(entries)",
        readings="sum(readings)",
        patients="count(patient_id)",
        listed="bool_or(listed)",
    )
    return (
        union_all([usage, allowed])
        .groupBy("code")
        .agg(*totals)
        .withColumn("concept", group_name("code", concepts))
    )


def audit_record_quality(entries: DataFrame, late_hours: int = 24) -> DataFrame:
    """Return one row with counts of incomplete, late, duplicate and conflicting chart or lab entries.

    ``repeats`` counts complete entries that duplicate another's patient, item, timestamp and value. ``conflicts``
    counts the (patient, item, timestamp) keys that have more than one distinct value.

    Only these two metrics need entries to be co-located, and one shuffle by patient and timestamp serves both.
    Patients with enough entries in a day to skew a task use two shuffles instead, which deduplicate map-side first
    and include the value in the partition key.
    """
    flagged = entries.withColumns(
        {
            "no_item": F.expr("coalesce(code = '', true)"),
            "no_time": F.expr("ts IS NULL"),
            "no_number": ~is_finite("value").eqNullSafe(True),
            "late": F.expr(f"stored_at > ts + INTERVAL {late_hours} HOURS"),
        }
    ).withColumn("complete", F.expr("NOT (no_item OR no_time OR no_number)"))
    flags = ("no_item", "no_time", "no_number", "late")
    stats = collect_block_stats(
        flagged, ["patient_id"], hours=24, flags=[*flags, "complete"]
    )
    spark = entries.sparkSession
    complete = flagged.where("complete")
    num_complete = stats.counts["complete"]
    is_skewed = stats.crowded(
        min(LARGEST_DAY, num_complete / get_shuffle_partitions(spark))
    )
    num_partitions = max(
        math.ceil(num_complete / ENTRIES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    distinct_counts = union_all(
        df.groupBy("patient_id", "code", "ts").agg(
            *named_exprs(numbers="count(DISTINCT value)")
        )
        for df in (
            complete.where(~is_skewed).repartition(num_partitions, "patient_id", "ts"),
            complete.where(is_skewed),
        )
    )
    return distinct_counts.agg(
        *named_exprs(
            **{name: f"{stats.counts[name]}L" for name in ("entries", *flags)},
            repeats=f"{num_complete}L - coalesce(sum(numbers), 0)",
            conflicts="count_if(numbers > 1)",
        )
    )


def audit_post_index_leakage(labs: DataFrame, cohort: Lookup) -> DataFrame:
    """Per label and concept, count lab results after the index time and measure how far they shift a patient's mean."""
    return (
        cohort.join(labs)
        .groupBy("label", "concept", "patient_id")
        .agg(
            *named_exprs(
                results="count(*)",
                later="count_if(ts > index_ts)",
                shift="avg(value) - avg(value) FILTER (WHERE ts <= index_ts)",
            )
        )
        .groupBy("label", "concept")
        .agg(
            *named_exprs(
                results="sum(results)",
                results_after="sum(later)",
                patients="count(*)",
                patients_after="count_if(later > 0)",
                mean_shift="avg(shift)",
            )
        )
    )


def compare_feature_tables(
    old: DataFrame, new: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Per feature, count patients whose value was added, removed, changed by more than ``tolerance``, or unchanged."""
    versions = [
        old.selectExpr("patient_id", "feature", "value AS old"),
        new.selectExpr("patient_id", "feature", "value AS new"),
    ]
    return (
        union_all(versions)
        .groupBy("patient_id", "feature")
        .agg(*named_exprs(old="max(old)", new="max(new)"))
        .groupBy("feature")
        .agg(
            *named_exprs(
                added="count_if(old IS NULL)",
                removed="count_if(new IS NULL)",
                changed=f"count_if(abs(new - old) > {tolerance!r}D)",
                unchanged=f"count_if(abs(new - old) <= {tolerance!r}D)",
            )
        )
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Per ``column_name`` of a string table, count ``records``, non-empty (``filled``) and ``distinct_values``."""
    aliases = [f"field_{index}" for index in range(len(df.columns))]
    values_sql = f"CAST(array({', '.join(aliases)}) AS ARRAY<STRING>)"
    unpivoted = df.toDF(*aliases).selectExpr(
        f"posexplode({values_sql}) AS (place, text)", "1 AS records"
    )
    placeholders = df.sparkSession.range(len(aliases), numPartitions=1).selectExpr(
        "id AS place", "0 AS records"
    )
    return (
        union_all([unpivoted, placeholders])
        .groupBy("place", "text")
        .agg(*named_exprs(records="sum(records)"))
        .groupBy("place")
        .agg(
            *named_exprs(
                records="sum(records)",
                filled="sum(IF(text != '', records, 0))",
                distinct_values="count_if(text != '')",
            )
        )
        .selectExpr(
            f"{string_array_sql(df.columns)}[place] AS column_name",
            "records",
            "filled",
            "distinct_values",
        )
    )
