"""Tests comparing approximate aggregations with exact results."""

import pytest

from tests.support import assert_same_table, sort_rows, collect_sorted_rows, run_sql
from wardlens.operators.evaluation import compute_auc, compute_binned_auc
from wardlens.operators.sketches import PERCENTILES
from wardlens.queries.cohorts_sql import LABELS
from wardlens.queries.evaluation import approx_reading_auc
from wardlens.queries.evaluation_sql import READING_AUC
from wardlens.queries.grouping_sql import ALL_READINGS
from wardlens.queries.reports import approx_concept_quantiles, approx_patients_per_item


def assert_aucs_close(estimated, exact):
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], abs=0.0025
    )


def test_approx_reading_auc_has_exact_counts_and_bounded_error(spark, data_dir):
    exact = run_sql(READING_AUC, data_dir)
    assert_aucs_close(
        collect_sorted_rows(approx_reading_auc(spark, data_dir)),
        sort_rows(zip(*exact.to_pydict().values())),
    )
    labelled_sql = f"SELECT concept, label, value AS score FROM ({ALL_READINGS}) JOIN ({LABELS}) USING (subject_id)"
    assert_same_table(
        compute_auc(
            spark.createDataFrame(run_sql(labelled_sql, data_dir)), ["concept"]
        ).toArrow(),
        exact,
    )


def test_binned_auc_handles_continuous_scores_outliers_ties_and_rare_classes(spark):
    cases = {
        "continuous": ("noise + id % 2 / 4", "id % 2"),
        "outliers": (
            "IF(id % 101 = 0, 1e300 * (noise - 0.5), 1 + 1e-9 * (noise + id % 2 / 4))",
            "id % 2",
        ),
        "one_common_value": ("IF(id % 3 = 0, 0.5, noise * (1 + id % 2))", "id % 2"),
        "rare_and_narrow": ("noise", "noise BETWEEN 0.7 AND 0.7005"),
        "one_class": ("noise", "1"),
        "mostly_unusable": (
            "CASE WHEN id < 9 THEN noise WHEN id < 99 THEN double('nan') END",
            "id % 2",
        ),
    }
    stack_args = ", ".join(
        f"'{name}', double({score}), int({label})"
        for name, (score, label) in cases.items()
    )
    noise_df = spark.range(0, 60_000, 1, 7).selectExpr(
        "id", "pmod(xxhash64(id), 1000000007) / 1000000007 AS noise"
    )
    scores_df = noise_df.selectExpr(
        f"stack({len(cases)}, {stack_args}) AS (kind, score, label)"
    )
    assert_aucs_close(
        collect_sorted_rows(compute_binned_auc(scores_df, ["kind"])),
        collect_sorted_rows(compute_auc(scores_df, ["kind"])),
    )
    assert compute_binned_auc(scores_df.where("false"), ["kind"]).collect() == []


def test_approx_quantiles_are_observed_values_with_bounded_rank_error(spark, data_dir):
    values_by_concept = dict(
        list(run_sql(ALL_READINGS, data_dir).to_pandas().groupby("concept")["value"])
    )
    rows = approx_concept_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (concept, pct) for concept in sorted(values_by_concept) for pct in PERCENTILES
    ]
    for concept, pct, reading_count, value in rows:
        assert (
            reading_count == len(values_by_concept[concept])
            and (values_by_concept[concept] == value).any()
        )
        assert (values_by_concept[concept] < value).sum() <= (
            pct / 100 + 0.001
        ) * reading_count + 1
        assert (values_by_concept[concept] <= value).sum() >= (
            pct / 100 - 0.001
        ) * reading_count - 1


def test_approx_patient_counts_are_within_five_percent(spark, data_dir):
    events_pdf = (
        run_sql("SELECT * FROM chart_events", data_dir)
        .to_pandas()
        .dropna(subset=["itemid", "charttime"])
    )
    exact = {}
    for period in (
        events_pdf["charttime"].dt.to_period("Q").dt.strftime("%Y-Q%q"),
        "all",
    ):
        for key, patient_ids in events_pdf.assign(period=period).groupby(
            ["itemid", "period"]
        )["subject_id"]:
            exact[key] = (len(patient_ids), patient_ids.nunique())
    rows = approx_patients_per_item(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        entry_count, patient_count = exact[row.itemid, row.period]
        assert row.entries == entry_count and abs(row.patients - patient_count) <= max(
            2, 0.05 * patient_count
        )
