"""Approximate aggregates over all readings, using fixed-size sketches built per task and merged losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import named_exprs

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%, in sketches of at most 16 KB.
DISTINCT_PRECISION = 14


def estimate_concept_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return each concept's exact ``readings`` count and an observed ``value`` approximating each percentile ``pct``."""
    probabilities_sql = ", ".join(
        f"{percentile / 100!r}D" for percentile in percentiles
    )
    quantiles_sql = (
        f"percentile_approx(value, array({probabilities_sql}), {QUANTILE_ACCURACY})"
    )
    return (
        readings.groupBy("concept")
        .agg(*named_exprs(readings="count(*)", quantiles=quantiles_sql))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "quantiles")).alias(
                "pct", "value"
            ),
        )
        .select("concept", "pct", "readings", "value")
    )


def estimate_patients_per_item(entries: DataFrame) -> DataFrame:
    """Return the exact count of timestamped entries and approximate distinct patient count per code and ``period``.

    Periods are calendar quarters such as ``2101-Q3``, plus an ``all`` rollup that merges the quarterly sketches.
    """
    quarter_sql = "concat(year(quarter_start), '-Q', quarter(quarter_start))"
    return (
        entries.where("code IS NOT NULL AND ts IS NOT NULL")
        .groupBy("code", F.expr("trunc(CAST(ts AS DATE), 'QUARTER') AS quarter_start"))
        .agg(
            *named_exprs(
                entries="count(*)",
                sketch=f"hll_sketch_agg(patient_id, {DISTINCT_PRECISION})",
            )
        )
        .selectExpr(
            "code",
            "entries",
            "sketch",
            f"explode(array({quarter_sql}, 'all')) AS period",
        )
        .groupBy("code", "period")
        .agg(
            *named_exprs(
                entries="sum(entries)",
                patients="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )
