"""Tests for cohorts, features and vectors, using six synthetic patients with hand-computed expected results."""

from dataclasses import replace

import pytest
from pyspark.ml.linalg import SparseVector

from tests.support import at, make_records, collect_sorted_rows
from wardlens.operators.cohorts import (
    build_cohort,
    build_negative_cohort,
    build_positive_cohort,
)
from wardlens.operators.concepts import group_records
from wardlens.operators.features import build_features_by_lead
from wardlens.operators.vectors import attach_labels
from wardlens.plans.study import derive_features, prepare_study
from wardlens.rules import CORRECTED, ORIGINAL
from wardlens.runtime import create_small_dataframe
from wardlens.sinks.concept_store import ConceptStore

CHART = [
    (1, "211", at(8, seconds=-1), 200),
    (1, "211", at(8), 80),
    (1, "220045", at(38), 100),
    (1, "211", at(38, seconds=1), 200),
    (1, "51", at(60), 85),
    (2, "455", at(34), 88),
    (2, "455", at(34, 31), 90),
    (3, "618", at(24), 18),
    (3, "55", at(25), 300),
    (3, "50971", at(25), 0),
    (4, "211", at(0), 70),
    (4, "211", at(24), 110),
    (6, "211", None, 70),
    (6, "211", at(1), float("nan")),
]
LABS = [
    (1, "50912", at(0), 1),
    (1, "50912", at(72), 3),
    (3, "51006", at(30), 20),
    (3, "51067", at(192), 5),
]
CODES = {
    1: ["78552", "4280", "42822"],
    2: ["99592"],
    3: ["25000"],
    4: ["78552"],
    5: ["2080"],
    6: ["4019"],
}
DIAGNOSES = [
    (patient_id, code) for patient_id, codes in CODES.items() for code in codes
]

ORIGINAL_PATIENTS = [
    (1, 1, at(38), {"78552": 1, "CREATININE": 2, "ChroHF": 2, "HR": 90}),
    (2, 0, at(34, 31), {"99592": 1, "SBP": 89}),
    (3, 0, at(30), {"BUN": 20, "Diabetes": 1, "Potassium": 0, "RR": 18}),
    (4, 1, at(2), {"78552": 1, "HR": 70}),
    (5, 0, None, {"ImmunoCompromised": 1}),
]
# Patient 2 becomes positive with an index time before all their readings, so they have no features.
CORRECTED_PATIENTS = [
    (1, 1, at(38), {"CREATININE": 1, "ChroHF": 2, "HR": 90}),
    (3, 0, at(30), {"BUN": 20, "Diabetes": 1, "Potassium": 0, "RR": 18, "UO": 300}),
    (4, 1, at(2), {"HR": 70}),
    (5, 0, None, {"ImmunoCompromised": 1}),
]


@pytest.fixture(scope="module")
def records(spark):
    return make_records(spark, CHART, LABS, DIAGNOSES)


@pytest.fixture(scope="module")
def prepared(records):
    return prepare_study(records)


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
@pytest.mark.parametrize(
    ("rules", "expected"),
    [(ORIGINAL, ORIGINAL_PATIENTS), (CORRECTED, CORRECTED_PATIENTS)],
)
def test_derives_labels_index_times_and_features(
    request, records, session, rules, expected
):
    request.getfixturevalue(session)
    assert (
        collect_sorted_rows(
            derive_features(records, rules, ["label", "index_ts"]).by_name()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rules", "positives"), [(ORIGINAL, {1, 4}), (CORRECTED, {1, 2, 4})]
)
def test_positive_and_negative_cohorts_are_disjoint_and_exhaustive(
    records, rules, positives
):
    grouped = group_records(records, rules)
    assert collect_sorted_rows(build_positive_cohort(grouped, rules)) == [
        (patient_id,) for patient_id in sorted(positives)
    ]
    assert collect_sorted_rows(build_negative_cohort(grouped, rules)) == [
        (patient_id,) for patient_id in sorted({1, 2, 3, 4, 5} - positives)
    ]


def test_derives_features_from_concept_store(spark, records, tmp_path):
    store = ConceptStore(spark, str(tmp_path))
    store.write(group_records(records, CORRECTED).readings)
    stored_records = store.records(records.diagnoses, ORIGINAL)
    assert (
        collect_sorted_rows(
            derive_features(stored_records, ORIGINAL, ["label", "index_ts"]).by_name()
        )
        == ORIGINAL_PATIENTS
    )


def test_dictionary_contains_only_observed_features(prepared):
    assert prepared.dimension == 11
    assert list(prepared.dictionary.items())[:4] == [
        ("78552", 0),
        ("99592", 1),
        ("BUN", 2),
        ("CREATININE", 3),
    ]


def test_sparse_vectors_keep_explicit_zeros_and_match_dense_vectors(prepared):
    sparse = dict(prepared.examples.select("patient_id", "features").collect())
    dense = dict(prepared.patients.dense().select("patient_id", "features").collect())
    assert all(isinstance(vector, SparseVector) for vector in sparse.values())
    assert (sparse[3].indices.tolist(), sparse[3].values.tolist()) == (
        [2, 5, 8, 9],
        [20, 1, 0, 18],
    )
    assert {
        patient_id: vector.toArray().tolist() for patient_id, vector in sparse.items()
    } == {patient_id: vector.toArray().tolist() for patient_id, vector in dense.items()}


def test_alignment_drops_unknown_features_and_leaves_missing_features_null(prepared):
    aligned = prepared.patients.aligned(["HR", "new", "78552"]).where(
        "patient_id IN (1, 5)"
    )
    assert collect_sorted_rows(aligned.rows, "patient_id", "feature_values") == [
        (1, [90, None, 1]),
        (5, [None, None, None]),
    ]


def test_attach_labels_drops_unmatched_patients(spark, prepared):
    labels_df = create_small_dataframe(
        spark, [(1, 1), (5, 0), (9, 1)], "patient_id bigint, label int"
    )
    assert collect_sorted_rows(
        attach_labels(prepared.patients.sparse(), labels_df), "patient_id", "label"
    ) == [(1, 1), (5, 0)]


def test_preview_shows_two_vectors(prepared, capsys):
    prepared.show_preview()
    output = capsys.readouterr().out
    assert output.count("(11,[") == 2 and "(11,[1,10],[1.0,89.0])" in output


def test_lead_time_sweep_matches_single_lead_features(records):
    grouped = group_records(records, CORRECTED)
    features_by_lead = build_features_by_lead(
        grouped, build_cohort(grouped, CORRECTED), CORRECTED, [0, 22]
    )
    for lead_hours in (0, 22):
        expected_df = derive_features(
            records, replace(CORRECTED, lead_hours=lead_hours)
        ).by_name()
        assert collect_sorted_rows(
            features_by_lead.where(f"lead_hours = {lead_hours}")
            .by_name()
            .drop("lead_hours")
        ) == collect_sorted_rows(expected_df)
