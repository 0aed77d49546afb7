"""Test reports and parameter sweeps on six synthetic patients against hand-computed results.

patient  label  index  features
1        1      8 h    78552 1, BUN 20, ChroHF 2, Diabetes 1, HR 100
2        0      41 h   99592 1, BUN 20, ChroHF 1, HR 70, SBP 88.5; under corrected rules, label 1 and index 18 h
3        0      5 h    ChroHF 1, Diabetes 1, HR 90
4        1      none   78552 1
5        excluded from the study because none of their codes maps to a group
6        0      1 h    BUN 40
"""

from itertools import product
from math import nan, sqrt

import pytest

from tests.support import at, sort_rows, collect_sorted_rows
from tests.ward import write_tables
from wardlens.queries import episodes, features, reports

CHART = [
    *[(1, "211", at(0), 80), (1, "211", at(0), 100), (1, "211", at(7.5), 120)],
    *[(1, "51", at(30), 85), (1, "51", at(31), 84), (1, "51", at(32), 120)],
    *[
        (2, "211", at(10), 60),
        (2, "211", at(10), 60),
        (2, "211", at(41), 70),
        (2, "55", at(12), 50),
    ],
    *[(2, "51", at(40), 88), (2, "51", at(40, 31), 89, at(64, 31))],
    *[(3, "211", at(5), 90, at(30)), (5, "7102", at(0), nan), (5, None, None, 1)],
]
LABS = [
    (1, "51006", at(2), 10),
    (1, "51006", at(20), 30),
    (2, "51006", at(41), 20),
    (6, "51006", at(1), 40),
]
CODES = {
    1: "78552 4280 4280 25000 4019",
    2: "99592 4280 4019",
    3: "4280 25000",
    4: "78552 E8790",
    5: "4019",
}
LEAD_HOURS = (0, 6, 12, 22)

EXPECTED_RESULTS = {
    episodes.episode_rule_sweep: [
        (
            threshold,
            minutes,
            *((2, 1, 3) if threshold >= 90 and minutes < 60 else (0, 0, 2)),
        )
        for threshold, minutes in product((80, 85, 90, 95, 100), (15, 30, 60))
    ],
    episodes.labs_at_episode_onset: [
        (1, at(30), "BUN", at(20), 30),
        *(
            (1, at(30), concept, None, None)
            for concept in ("Bicarbonate", "CREATININE")
        ),
        *(
            (2, at(40), concept, None, None)
            for concept in ("BUN", "Bicarbonate", "CREATININE")
        ),
    ],
    features.last_values_at_index: [
        (1, 1, "BUN", at(2), 10, 6),
        (1, 1, "HR", at(7.5), 120, 0.5),
        (2, 0, "BUN", at(41), 20, 0),
        (2, 0, "HR", at(41), 70, 0),
        (2, 0, "SBP", at(40, 31), 89, 29 / 60),
        (3, 0, "HR", at(5), 90, 0),
        (6, 0, "BUN", at(1), 40, 0),
    ],
    features.window_sweep_features: [
        (22, 6, 1, "HR", 120, 1),
        *((0, lookback, 1, "SBP", 85, 1) for lookback in (6, 30, 48)),
        *((*window, 1, "HR", 100, 3) for window in product(LEAD_HOURS, (30, 48))),
        *((*window, 2, "HR", 70, 1) for window in product(LEAD_HOURS, (6, 30))),
        *((lead, 48, 2, "HR", 190 / 3, 3) for lead in LEAD_HOURS),
        *((*window, 2, "SBP", 88.5, 2) for window in product(LEAD_HOURS, (6, 30, 48))),
        *((*window, 3, "HR", 90, 1) for window in product(LEAD_HOURS, (6, 30, 48))),
    ],
    reports.pre_index_trajectory: [
        (0, "HR", 0, 2, 2, 80),
        (0, "SBP", 0, 1, 1, 89),
        (0, "SBP", 1, 1, 1, 88),
        (1, "HR", 0, 1, 1, 120),
        (1, "HR", 8, 2, 1, 90),
    ],
    reports.cohort_attrition: [
        (1, "recorded", 6, 2, 0),
        (2, "mapped", 5, 2, 1),
        (3, "indexed", 4, 1, 1),
        (4, "observed", 3, 1, 1),
    ],
    reports.code_coverage_audit: [
        ("chart", "211", 7, 7, 3, True, "HR"),
        ("chart", "51", 5, 5, 2, False, "SBP"),
        ("chart", "55", 1, 1, 1, False, None),
        ("chart", "7102", 1, 0, 1, False, None),
        ("chart", "999", 0, 0, 0, True, None),
        ("lab", "51006", 4, 4, 3, True, "BUN"),
    ],
    reports.record_quality_report: [
        ("chart", 15, 1, 1, 1, 1, 1, 1),
        ("lab", 4, 0, 0, 0, 0, 0, 0),
    ],
    reports.post_index_leakage: [(0, "BUN", 2, 0, 2, 0, 0), (1, "BUN", 2, 1, 1, 1, 10)],
    reports.rule_correction_impact: [
        ("78552", 0, 2, 0, 0),
        ("99592", 0, 1, 0, 0),
        ("BUN", 0, 1, 1, 1),
        ("ChroHF", 0, 0, 0, 3),
        ("Diabetes", 0, 0, 0, 2),
        ("HR", 0, 0, 1, 2),
        ("SBP", 0, 1, 0, 0),
        ("UO", 1, 0, 0, 0),
    ],
    reports.feature_profile_by_label: [
        (0, "99592", 1, 2 / 3, 1, None, 1),
        (0, "BUN", 2, 1 / 3, 30, sqrt(200), 30),
        (0, "ChroHF", 2, 1 / 3, 1, 0, 1),
        (0, "Diabetes", 1, 2 / 3, 1, None, 1),
        (0, "HR", 2, 1 / 3, 80, sqrt(200), 80),
        (0, "SBP", 1, 2 / 3, 88.5, None, 88.5),
        (1, "78552", 2, 0, 1, 0, 1),
        (1, "BUN", 1, 0.5, 20, None, 20),
        (1, "ChroHF", 1, 0.5, 2, None, 2),
        (1, "Diabetes", 1, 0.5, 1, None, 1),
        (1, "HR", 1, 0.5, 100, None, 100),
    ],
    reports.single_feature_auc: [
        ("78552", 2, 0, 1),
        ("99592", 0, 1, 2 / 6),
        ("BUN", 1, 2, 2 / 6),
        ("ChroHF", 1, 2, 3.5 / 6),
        ("Diabetes", 1, 1, 3.5 / 6),
        ("HR", 1, 2, 3.5 / 6),
        ("SBP", 0, 1, 2 / 6),
    ],
    reports.comorbidity_pairs: [
        ("99592", "ChroHF", 1, 0, 4 / 3),
        ("ChroHF", "Diabetes", 2, 1, 4 / 3),
    ],
    reports.unmapped_diagnosis_screen: [("4019", 1, 1, 5 / 3), ("E8790", 1, 0, 7)],
}


@pytest.fixture(scope="module")
def six_patients(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("six"),
        chart_events=CHART,
        lab_events=LABS,
        diagnoses=[
            (patient_id, code)
            for patient_id, codes in CODES.items()
            for code in codes.split()
        ],
        code_lists=[("chart", "211"), ("chart", "999"), ("lab", "51006")],
    )


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, six_patients, query):
    def approx_if_numeric(value):
        return pytest.approx(value, abs=1e-9) if type(value) in (int, float) else value

    assert collect_sorted_rows(query(spark, six_patients)) == [
        tuple(map(approx_if_numeric, row)) for row in sort_rows(EXPECTED_RESULTS[query])
    ]


def test_feature_correlations(spark, six_patients):
    actual = {
        (left, right): value
        for left, right, value in reports.feature_correlations(
            spark, six_patients
        ).collect()
    }
    expected = {
        ("78552", "label"): 1,
        ("99592", "SBP"): 1,
        ("Diabetes", "label"): 1 / 6,
        ("99592", "label"): -(6**-0.5),
    }
    assert len(actual) == 28 and {
        pair: actual[pair] for pair in expected
    } == pytest.approx(expected)
