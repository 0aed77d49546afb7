"""Tests for building the feature dictionary and vectors from long-format tables with no predefined feature names."""

import pytest

from tests.support import collect_sorted_rows
from wardlens.operators.long_features import vectorize
from wardlens.plans.study import derive_features, run_study_on_long_features
from wardlens.rules import ORIGINAL
from wardlens.runtime import create_small_dataframe
from wardlens.sources.tables import read_source_records

SCHEMA = "patient_id bigint, feature string, value double"


def test_vectorized_feature_table_matches_study_vectors(spark, ward_dir):
    patient_features = derive_features(
        read_source_records(spark, ward_dir), ORIGINAL, carry=()
    ).stored()
    encoded = vectorize(patient_features.long())
    assert encoded.names(100) == patient_features.names
    vector_maps = [
        {patient_id: str(vector) for patient_id, vector in df.collect()}
        for df in (encoded.vectors, patient_features.sparse())
    ]
    assert vector_maps[0] == vector_maps[1]


def test_vectors_stay_sparse_with_thousands_of_features(cluster_like):
    features_df = cluster_like.range(30_000).selectExpr(
        "id DIV 3 AS patient_id", "string(id) AS feature", "id % 3 AS value"
    )
    edge_cases_df = create_small_dataframe(
        cluster_like,
        [(-1, "😀", 1), (-1, "ｚ", 2), (-1, "", 3), (-1, "absent", None)],
        SCHEMA,
    )
    encoded = vectorize(features_df, edge_cases_df)
    assert encoded.names(40_000) == tuple(
        sorted([*map(str, range(30_000)), "😀", "ｚ", ""])
    )
    assert {
        (vector.size, len(vector.indices)) for _, vector in encoded.vectors.collect()
    } == {(30_003, 3)}
    assert collect_sorted_rows(
        encoded.long(), *features_df.columns
    ) == collect_sorted_rows(features_df.union(edge_cases_df).dropna())


@pytest.mark.parametrize("second", [(1, "a", 1), (None, "a", 1), (1, None, 1)])
def test_vectorize_rejects_duplicate_or_null_keys(spark, second):
    with pytest.raises(ValueError, match="values of the feature"):
        vectorize(
            create_small_dataframe(spark, [(1, "a", 1)], SCHEMA),
            create_small_dataframe(spark, [second], SCHEMA),
        )


def test_study_rejects_fewer_features_than_components(spark):
    features_df = create_small_dataframe(
        spark, [(patient_id, "a", patient_id) for patient_id in range(9)], SCHEMA
    )
    with pytest.raises(ValueError, match="10 principal components of 1 features"):
        run_study_on_long_features(
            [features_df],
            features_df.selectExpr("patient_id", "int(patient_id % 2) AS label"),
        )
