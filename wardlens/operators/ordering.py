"""Running totals, ranks and medians over groups too large for one task.

A window over a whole table, or over one of a few large groups, runs in a single task. To avoid that, rows are range
partitioned into consecutive slices. Each slice is summed independently and offset by the total of preceding slices.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import named_exprs
from wardlens.runtime import collect_bounded, materialize, create_small_dataframe

# There is one subtotal per shuffle partition and at most one more per group, regardless of the row count.
SUBTOTAL_LIMIT = 1_000_000


def with_range_slice(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range partition by ``order_by`` into roughly equal partitions and add the partition ID as ``slice``."""
    return df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())


def _compute_slice_offsets(
    slices: DataFrame, group_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Per group and slice, sum ``count_cols`` over preceding slices (``earlier``) and the full group (``whole``)."""
    subtotals = slices.groupBy(*group_cols, "slice").agg(
        F.array(*(F.sum(name) for name in count_cols))
    )
    rows = collect_bounded(subtotals, SUBTOTAL_LIMIT, "slices of groups")
    totals = defaultdict(lambda: np.zeros(len(count_cols), dtype=np.int64))
    prefix_sums = []
    for *group, slice_id, sums in sorted(rows, key=lambda row: row["slice"]):
        prefix_sums.append((tuple(group), slice_id, totals[tuple(group)].tolist()))
        totals[tuple(group)] += sums
    schema = (
        slices.select(*group_cols, "slice")
        .selectExpr("*", "array(0L) AS earlier", "array(0L) AS whole")
        .schema
    )
    offsets = [
        (*group, slice_id, sums, totals[group].tolist())
        for group, slice_id, sums in prefix_sums
    ]
    return create_small_dataframe(slices.sparkSession, offsets, schema)


def with_running_counts(
    df: DataFrame,
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """For each integer column ``c`` in ``count_cols``, add ``running_c`` (including the current row) and ``total_c``.

    ``order_by`` must be unique within each group. ``group_cols`` must be low-cardinality and non-null.
    """
    # Range boundaries are sampled, so materialize the slices to keep them consistent across the two downstream jobs.
    slices = materialize(with_range_slice(df, *group_cols, *order_by))
    running_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_exprs = {}
    for index, name in enumerate(count_cols):
        sum_exprs[f"running_{name}"] = F.sum(name).over(running_window) + F.expr(
            f"earlier[{index}]"
        )
        sum_exprs[f"total_{name}"] = F.expr(f"whole[{index}]")
    offsets = F.broadcast(_compute_slice_offsets(slices, group_cols, count_cols))
    return (
        slices.join(offsets, [*group_cols, "slice"])
        .withColumns(sum_exprs)
        .select(*df.columns, *sum_exprs)
    )


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive 1-based ``rank`` and the total row count as ``ranked``. ``order_by`` must have no ties."""
    counted = with_running_counts(df.withColumn("one", F.lit(1)), order_by, ["one"])
    return counted.withColumnsRenamed(
        {"running_one": "rank", "total_one": "ranked"}
    ).drop("one")


def compute_exact_medians(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's median ``value`` as ``median_value``, averaging the two middle values for even counts."""
    value_counts = df.groupBy(*group_cols, "value").agg(*named_exprs(copies="count(*)"))
    lower = "min(value) FILTER (WHERE 2 * running_copies >= total_copies)"
    upper = "min(value) FILTER (WHERE 2 * running_copies > total_copies)"
    cumulative_counts = with_running_counts(
        value_counts, ["value"], ["copies"], group_cols
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        *named_exprs(median_value=f"{lower} / 2 + {upper} / 2")
    )
