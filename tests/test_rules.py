from dataclasses import replace

import pytest

from tests.support import sort_rows, collect_sorted_rows
from wardlens.operators.concepts import (
    group_codes,
    filter_by_code_groups,
    flag_allow_listed,
)
from wardlens.rules import CORRECTED, ORIGINAL, CodeGroup, ModelSettings
from wardlens.runtime import create_small_dataframe

GROUPED_CODES = {
    "LiverOrCyrrhosis": ["571", "5712"],
    "ImmunoCompromised": ["V580", "V5865", "042", "2080", "20280"],
    "Hemtologicalmalignancy": ["20800", "20410", "2000"],
    "ChroHF": ["4280", "428.0", "42822", "42842"],
    "ChroOrganInsuf": ["5856", "51883"],
    "Diabetes": ["25000"],
    "99590": ["99590"],
    "78552": ["78552"],
    "Metastica carcinoma": ["1400", "1659", "1700", "1759", "179", "1991"],
}
UNMATCHED_CODES = [
    "1399",
    "1660",
    "1760",
    "1789",
    "V5811",
    "v580",
    "42",
    "1.5",
    "1E2",
    "785.52",
    "１５０9",
    "",
    None,
]


def test_group_codes_uses_first_match_and_drops_unmatched_codes(spark):
    expected = [(code, name) for name, codes in GROUPED_CODES.items() for code in codes]
    codes_df = create_small_dataframe(
        spark, [(code,) for code in [*dict(expected), *UNMATCHED_CODES]], "code string"
    )
    assert collect_sorted_rows(
        group_codes(codes_df, ORIGINAL.diagnosis_groups)
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        filter_by_code_groups(codes_df, ORIGINAL.diagnosis_groups)
    ) == sort_rows((code,) for code, _ in expected)


def test_group_codes_handles_special_characters(spark):
    special_codes = ["it's", "a\\b", "${x}", '"', "é", ""]
    groups = [CodeGroup(f"group {code}", (code,)) for code in special_codes]
    codes_df = create_small_dataframe(
        spark, [(code,) for code in [*special_codes, "other"]], "code string"
    )
    assert collect_sorted_rows(group_codes(codes_df, groups)) == sort_rows(
        (code, f"group {code}") for code in special_codes
    )
    assert collect_sorted_rows(group_codes(codes_df, [])) == []


@pytest.mark.parametrize("inline_limit", [1, 100], ids=["joined", "inlined"])
def test_flag_allow_listed_does_not_duplicate_rows(cluster_like, inline_limit):
    input_df = create_small_dataframe(
        cluster_like, [("6",), ("6",), ("06",), (None,)], "code string"
    )
    allow_list_df = create_small_dataframe(
        cluster_like, [("6",), ("6",), ("51",), (None,)], "code string"
    )
    assert collect_sorted_rows(
        flag_allow_listed(input_df, allow_list_df, inline_limit)
    ) == [("06", False), ("6", True), ("6", True), (None, False)]


def test_feature_names_are_in_code_point_order():
    assert ORIGINAL.feature_names[5:10] == (
        "99594",
        "BUN",
        "Bicarbonate",
        "CREATININE",
        "ChroHF",
    )
    assert (len(ORIGINAL.feature_names), len(CORRECTED.feature_names)) == (21, 22)


@pytest.mark.parametrize(
    ("make", "message"),
    [
        (
            lambda: replace(ORIGINAL, lab_concepts=(CodeGroup("WBC", ("51300",)),)),
            "more than one source: WBC",
        ),
        (
            lambda: replace(ORIGINAL, outcome_code="4019"),
            "must belong to a diagnosis group",
        ),
        (lambda: replace(ORIGINAL, lookback_hours=0), "look-back"),
        (lambda: CodeGroup("short", prefixes=("42",)), "3 characters"),
        (lambda: ModelSettings(solver="other"), "unknown solver"),
        (lambda: ModelSettings(regularization=0), "must be positive"),
    ],
)
def test_invalid_settings_raise_value_error(make, message):
    with pytest.raises(ValueError, match=message):
        make()
