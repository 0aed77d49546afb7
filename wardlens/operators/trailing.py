"""Aggregates over trailing time windows, inclusive at both ends.

A sliding window frame would put a patient's whole record in one task and recompute the frame for every row. Instead,
time is bucketed into blocks as long as the window. Each window is then a suffix of one block plus a prefix of the
next, and two running aggregates compute those parts in linear time. Nothing is subtracted, so an outlier cannot
degrade the precision of the sums after it has left the window.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import named_exprs
from wardlens.functions.times import MICROS_PER_HOUR, epoch_micros, time_bucket
from wardlens.operators.census import collect_block_stats
from wardlens.operators.joins import Lookup
from wardlens.records import union_all
from wardlens.rules import StudyRules

# SQL templates that merge a window's two partial aggregates. Either one can be null.
MERGE_EXPRESSIONS = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}

# Target number of cells (rows times columns) sorted per task, equal to 32 MB of numeric data.
CELLS_PER_TASK = 4_000_000

# Consecutive blocks partitioned together as one span, and the maximum readings that keep a span small relative to a task.
BLOCKS_PER_SPAN = 8
LARGEST_SPAN = 15_000


def _repartition_blocks(blocks: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Repartition by ``keys`` and block, deriving the partition count from the row count ``rows``.

    Spark sizes partitions by compressed bytes, up to a fixed partition count. Sparse sums compress to a fraction of
    the memory they need in a sort, so memory per task would otherwise grow with the data.
    """
    num_partitions = math.ceil(rows * len(blocks.columns) / CELLS_PER_TASK)
    return blocks.repartition(
        max(num_partitions, blocks.sparkSession.sparkContext.defaultParallelism),
        *keys,
        "block",
    )


def assign_time_blocks(points: DataFrame, hours: int, carry: bool = True) -> DataFrame:
    """Assign each point a time ``block`` and a ``position`` within it, and add a ``carried`` copy to the next block.

    Each block then contains every row needed by the windows that end in it. Use ``carry=False`` for points that
    only query a window and do not contribute to any aggregate.
    """
    block_micros = hours * MICROS_PER_HOUR
    carried_sql = "explode(array(false, true))" if carry else "false"
    return (
        points.withColumn("micros", epoch_micros("ts"))
        .selectExpr(
            "*",
            f"pmod(micros, {block_micros}L) AS position",
            f"{carried_sql} AS carried",
        )
        .withColumn(
            "block",
            F.expr(f"(micros - position) DIV {block_micros}L + IF(carried, 1, 0)"),
        )
        .drop("micros")
    )


def compute_trailing_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    rows: int | None,
) -> DataFrame:
    """Replace each column named in ``aggregates`` with its ``sum``, ``min`` or ``max`` over the trailing window.

    ``rows`` is an upper bound on the row count of ``blocks`` and only affects the partition count. Pass ``None``
    to skip repartitioning when the blocks are already partitioned by ``keys``.
    """
    window_spec = f"PARTITION BY {', '.join(keys)}, block ORDER BY position"
    agg_exprs = {
        column: F.expr(
            MERGE_EXPRESSIONS[function].format(
                f"{function}(IF(carried, NULL, {column})) OVER ({window_spec} ASC)",
                f"{function}(IF(carried, {column}, NULL)) OVER ({window_spec} DESC)",
            )
        )
        for column, function in aggregates.items()
    }
    partitioned = blocks if rows is None else _repartition_blocks(blocks, keys, rows)
    return (
        partitioned.withColumns(agg_exprs)
        .where("NOT carried")
        .drop("block", "position", "carried")
    )


def compute_running_sums(
    points: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    block_hours: int,
    rows: int,
) -> DataFrame:
    """Replace ``columns`` with their cumulative sums per key, ordered by ``ts``, which must be unique per key.

    Points are summed within time blocks, so the per-key window only processes one subtotal per block. ``rows`` is
    the row count of ``points`` and only affects the partition count.
    """
    keys_sql = ", ".join(keys)
    blocks = _repartition_blocks(
        points.withColumn("block", time_bucket("ts", block_hours)), keys, rows
    )
    preceding_window = f"OVER (PARTITION BY {keys_sql} ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    block_window = (
        f"OVER (PARTITION BY {keys_sql}, block ORDER BY ts ROWS UNBOUNDED PRECEDING)"
    )
    subtotals = blocks.groupBy(*keys, "block").agg(
        F.count("*"), *named_exprs(**{name: f"sum({name})" for name in columns})
    )
    offsets = subtotals.selectExpr(
        *keys,
        "block",
        *(f"sum({name}) {preceding_window} AS earlier_{name}" for name in columns),
    )
    sum_exprs = {
        name: F.expr(
            MERGE_EXPRESSIONS["sum"].format(
                f"earlier_{name}", f"sum({name}) {block_window}"
            )
        )
        for name in columns
    }
    return (
        blocks.join(offsets, [*keys, "block"])
        .withColumns(sum_exprs)
        .select(*points.columns)
    )


def compute_rolling_means(readings: DataFrame, hours: int) -> DataFrame:
    """Compute the reading count and mean over the trailing ``hours`` for each patient, concept and timestamp.

    Readings are shuffled once, in spans of several blocks. Only a span's last block is replicated to the next span;
    all other copies are made after the shuffle. Skewed series are pre-aggregated by timestamp and use single-block
    spans, so neither a densely sampled stay nor a burst of duplicate timestamps overloads a task.
    """
    keys = ["patient_id", "concept"]
    sum_exprs = named_exprs(readings="sum(readings)", total="sum(total)")
    block_stats = collect_block_stats(readings, keys, BLOCKS_PER_SPAN * hours)
    is_skewed = block_stats.crowded(LARGEST_SPAN)
    raw_points = readings.selectExpr(*keys, "ts", "1L AS readings", "value AS total")
    points = union_all(
        [
            raw_points.where(~is_skewed),
            raw_points.where(is_skewed).groupBy(*keys, "ts").agg(*sum_exprs),
        ]
    )

    span_length = F.when(is_skewed, 1).otherwise(BLOCKS_PER_SPAN)
    span_id = F.floor(F.col("block") / span_length)
    is_span_start = F.col("block") % span_length == 0
    shuffle_input = assign_time_blocks(points, hours).where(
        ~F.col("carried") | is_span_start
    )
    # A reading and its copy can each be buffered four times: by the partial and final aggregations and by two sorts.
    spans = _repartition_blocks(
        shuffle_input.select(span_id.alias("block"), *points.columns),
        keys,
        2 * 4 * block_stats.counts["entries"],
    )

    per_timestamp = (
        spans.withColumnRenamed("block", "span")
        .groupBy(*keys, "span", "ts")
        .agg(*sum_exprs)
    )
    blocks = assign_time_blocks(per_timestamp, hours).where(
        span_id.eqNullSafe(F.col("span"))
    )
    sums = compute_trailing_aggregates(
        blocks, [*keys, "span"], {"readings": "sum", "total": "sum"}, rows=None
    )
    return sums.selectExpr(*keys, "ts", "readings", "total / readings AS value")


def build_lab_hypotension_blocks(
    labs: DataFrame, pressures: DataFrame, rules: StudyRules, hours: int
) -> DataFrame:
    """Union lab results and low pressure readings into time blocks that :func:`labs_after_lows` matches independently."""
    low_pressures = (
        pressures.where(F.col("value") < rules.low_pressure)
        .groupBy("patient_id", "ts")
        .agg(*named_exprs(lowest_sbp="min(value)", last_low_ts="max(ts)"))
    )
    lab_results = labs.select("row_id", "patient_id", "concept", "ts", "value")
    return union_all(
        [
            assign_time_blocks(lab_results, hours, carry=False),
            assign_time_blocks(low_pressures, hours),
        ]
    )


def labs_after_lows(blocks: DataFrame) -> DataFrame:
    """Return lab results with a low pressure in their trailing window, adding ``lowest_sbp`` and ``last_low_ts``.

    Each window is computed once per timestamp and joined back, so any number of results may share a timestamp.
    """
    per_timestamp = blocks.groupBy(
        "patient_id", "block", "position", "carried", "ts"
    ).agg(
        *named_exprs(
            results="count(concept)",
            lowest_sbp="min(lowest_sbp)",
            last_low_ts="max(last_low_ts)",
        )
    )
    windows = compute_trailing_aggregates(
        per_timestamp,
        ["patient_id"],
        {"lowest_sbp": "min", "last_low_ts": "max"},
        blocks.count(),
    )
    matches = Lookup.store(windows.where("results > 0 AND last_low_ts IS NOT NULL"))
    lab_results = blocks.where("concept IS NOT NULL").select(
        "row_id", "patient_id", "concept", "ts", "value"
    )
    return matches.join(lab_results, ["patient_id", "ts"]).select(
        *lab_results.columns, "lowest_sbp", "last_low_ts"
    )
