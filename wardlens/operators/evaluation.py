"""Binary classification metrics for risk scores.

The input is any table with a numeric ``score`` (higher means more likely positive) and a ``label`` of 0 or 1. All
metrics except :func:`compute_binned_auc` are exact. Tied scores are aggregated before sorting, and no single task
processes all scores.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import named_exprs
from wardlens.operators.joins import Lookup
from wardlens.operators.ordering import with_range_slice, with_rank, with_running_counts
from wardlens.operators.sketches import QUANTILE_ACCURACY
from wardlens.runtime import materialize, get_shuffle_partitions

SCORES_PER_CHUNK = 10_000
QUANTILE_BITS = 9


def compute_shock_index(readings: DataFrame) -> DataFrame:
    """Compute the shock index as a baseline ``score``: maximum heart rate over minimum positive systolic pressure.

    ``readings`` holds labelled chart readings. Patients missing either measurement are excluded.
    """
    max_heart_rate = "max(value) FILTER (WHERE concept = 'HR')"
    min_pressure = "min(value) FILTER (WHERE concept = 'SBP' AND value > 0)"
    return (
        readings.where("concept IN ('HR', 'SBP')")
        .groupBy("patient_id", "label")
        .agg(*named_exprs(score=f"{max_heart_rate} / {min_pressure}"))
        .where("score IS NOT NULL")
    )


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.where("score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)")


def _count_labels(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *named_exprs(positives="count_if(label = 1)", negatives="count_if(label = 0)")
    )


def _count_labels_by_score(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return _count_labels(_filter_valid_scores(scores), *by, "score")


def _with_tie_credit(label_counts: DataFrame) -> DataFrame:
    return label_counts.selectExpr("*", "positives / 2 * negatives AS wins")


def _aggregate_auc(buckets: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Compute ROC AUC from score buckets ascending by ``order``, each with label counts and within-bucket ``wins``.

    ``wins`` is the Mann-Whitney U statistic. Each positive also forms a concordant pair with every negative in a lower
    bucket. These pairs are counted within each range slice, then across slices using the slice totals. A group has at
    most one slice per shuffle partition.
    """
    keys = [*by, "slice"]
    running_negatives = f"sum(negatives) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    slice_totals = (
        with_range_slice(buckets, *by, order)
        .selectExpr(
            "*",
            f"double(positives) * ({running_negatives} - negatives) AS beaten_below",
        )
        .groupBy(*keys)
        .agg(
            *named_exprs(
                positives="sum(positives)",
                negatives="sum(negatives)",
                wins="sum(wins + beaten_below)",
            )
        )
    )
    u_statistic = """aggregate(
        slices,
        struct(0D AS wins, 0D AS below),
        (sofar, part) -> struct(
            sofar.wins + part.wins + part.positives * sofar.below AS wins, sofar.below + part.negatives AS below
        )
    ).wins"""
    totals = slice_totals.groupBy(*by).agg(
        *named_exprs(
            positives="coalesce(sum(positives), 0)",
            negatives="coalesce(sum(negatives), 0)",
            slices="sort_array(collect_list(struct(slice, positives, negatives, wins)))",
        )
    )
    auc_expr = f"try_divide({u_statistic}, double(positives) * negatives) AS auc"
    return totals.selectExpr(*by, "positives", "negatives", auc_expr)


def compute_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``positives``, ``negatives`` and ``auc`` per group, or exactly one row if ``by`` is empty.

    ``auc`` is the probability that a random positive scores higher than a random negative, with ties counted as 0.5.
    It is null unless both classes are present.
    """
    return _aggregate_auc(
        _with_tie_credit(_count_labels_by_score(scores, by)), by, "score"
    )


def compute_binned_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate :func:`compute_auc` for groups with non-null keys, with exact counts and ``auc`` within 0.0025.

    The first pass estimates 511 quantiles per group. The second counts the scores at and between the quantiles, so a
    task emits at most 1,023 rows per group regardless of score cardinality. The only error comes from treating pairs
    in the same bin as ties, and under 0.5% of the larger class falls between any two adjacent quantiles.
    """
    valid_scores = _filter_valid_scores(scores)
    num_intervals = 2**QUANTILE_BITS
    probs = ", ".join(f"{i / num_intervals!r}D" for i in range(1, num_intervals))
    quantiles = valid_scores.groupBy(*by).agg(
        *named_exprs(
            cuts=f"percentile_approx(score, array({probs}), {QUANTILE_ACCURACY})"
        )
    )
    with_cuts = (
        Lookup.store(quantiles).join(valid_scores, by).withColumn("below", F.lit(0))
    )
    # Binary search for the number of quantiles below the score.
    for step in (2**bit for bit in reversed(range(QUANTILE_BITS))):
        with_cuts = with_cuts.withColumn(
            "below", F.expr(f"below + IF(cuts[below + {step - 1}] < score, {step}, 0)")
        )
    binned = with_cuts.withColumn(
        "bin", F.expr("2 * below + int(get(cuts, below) <=> score)")
    )
    return _aggregate_auc(
        materialize(_with_tie_credit(_count_labels(binned, *by, "bin"))), by, "bin"
    )


def compute_roc_curve(scores: DataFrame) -> DataFrame:
    """Compute true positive rate, false positive rate and precision at each distinct score threshold, highest first."""
    thresholds = _count_labels_by_score(scores).withColumn("points", F.lit(1))
    return with_running_counts(
        thresholds, [F.desc("score")], ["points", "positives", "negatives"]
    ).selectExpr(
        "running_points AS point",
        "score AS threshold",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        "try_divide(running_positives, total_positives) AS tpr",
        "try_divide(running_negatives, total_negatives) AS fpr",
        "running_positives / (running_positives + running_negatives) AS ppv",
    )


def rank_by_risk(scores: DataFrame) -> DataFrame:
    """Add ``rank`` by descending score, with ties broken by ``patient_id``, and ``ranked``, the total patient count."""
    return with_rank(scores, [F.desc("score"), "patient_id"])


def compute_risk_deciles(scores: DataFrame) -> DataFrame:
    """Compute the outcome rate and cumulative share of positives captured per risk decile, highest scores first."""
    deciles = (
        rank_by_risk(_filter_valid_scores(scores))
        .groupBy(F.expr("int(10 * (rank - 1) DIV ranked + 1) AS decile"))
        .agg(
            *named_exprs(
                patients="count(*)",
                positives="count_if(label = 1)",
                lowest_score="min(score)",
                highest_score="max(score)",
            )
        )
    )
    running_positives = "aggregate(tenths, 0L, (cases, tenth) -> cases + IF(tenth.decile <= decile, tenth.positives, 0))"
    return (
        deciles.selectExpr(
            "sort_array(collect_list(struct(*))) AS tenths",
            "sum(positives) AS all_cases",
        )
        .selectExpr("*", "inline(tenths)")
        .selectExpr(
            *deciles.columns,
            "positives / patients AS shock_rate",
            f"try_divide({running_positives}, all_cases) AS captured_share",
        )
    )


def bootstrap_auc(
    scores: DataFrame, num_resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Return one row with the exact ``auc``, its ``std_error`` and 95% confidence limits ``auc_low`` and ``auc_high``.

    Uses a Poisson bootstrap, so patients with the same score and label need only one draw. Each chunk of adjacent
    scores generates all its resamples from its own seed and emits only their totals, so patient rows are never
    replicated. Resample 0 is the original data. Resamples missing a class are ignored.
    """

    def resample_chunk(key: tuple[pa.Scalar], chunk: pa.Table) -> pa.Table:
        chunk_id = key[0].as_py()
        label_counts = chunk.sort_by("rank")
        rng = np.random.default_rng([seed, chunk_id])
        positives, negatives = (
            np.vstack([counts, rng.poisson(counts, (num_resamples, len(counts)))])
            for counts in (
                label_counts["positives"].to_numpy(),
                label_counts["negatives"].to_numpy(),
            )
        )
        u_terms = positives * (negatives.cumsum(axis=1) - negatives / 2)
        totals = {
            "positives": positives.sum(axis=1),
            "negatives": negatives.sum(axis=1),
            "wins": u_terms.sum(axis=1),
        }
        return pa.table(
            {
                "chunk": [chunk_id] * (num_resamples + 1),
                "resample": range(num_resamples + 1),
                **totals,
            }
        )

    # Chunks are small in bytes but expensive to resample, so AQE must not coalesce their partitions.
    chunk_totals = materialize(
        with_rank(_count_labels_by_score(scores), ["score"])
        .selectExpr(
            "rank", "positives", "negatives", f"rank DIV {SCORES_PER_CHUNK} AS chunk"
        )
        .repartition(get_shuffle_partitions(scores.sparkSession), "chunk")
        .groupBy("chunk")
        .applyInArrow(
            resample_chunk,
            "chunk bigint, resample bigint, positives bigint, negatives bigint, wins double",
        )
    )
    resampled_auc = "IF(resample > 0, auc, NULL)"
    return _aggregate_auc(chunk_totals, ["resample"], "chunk").selectExpr(
        "coalesce(max(IF(resample = 0, positives + negatives, NULL)), 0) AS patients",
        "max(IF(resample = 0, auc, NULL)) AS auc",
        f"stddev_samp({resampled_auc}) AS std_error",
        f"percentile({resampled_auc}, 0.025) AS auc_low",
        f"percentile({resampled_auc}, 0.975) AS auc_high",
    )
