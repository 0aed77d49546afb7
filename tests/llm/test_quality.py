import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.plain import (
    EDGE_CASE_DOCS,
    row_multiset,
    make_docs_df,
    random_text,
    read_table_rows,
)
from wardlens.llm import queries
from wardlens.llm.factorisation import (
    FactorisationMachine,
    FitSettings,
    SparseRows,
    fit_factorisation_machine,
)
from wardlens.llm.quality import fit_quality_model
from wardlens.llm.quality_features import (
    NUM_FEATURES,
    METADATA_FEATURE_OFFSET,
    featurise,
)
from wardlens.runtime import create_small_dataframe

FAST_FIT_SETTINGS = FitSettings(steps=60)
# Synthetic documents: odd ids have plain text, even ids have uppercase text with exclamation marks.
TRAINING_DOCS = [
    (
        100 + n,
        random_text(n, 50) if n % 2 else random_text(n, 50).upper().replace(" ", "!! "),
    )
    for n in range(60)
]
LABELS = [(doc_id, doc_id % 2) for doc_id, _ in TRAINING_DOCS]


def sparse(dense):
    rows, features = np.nonzero(dense)
    return SparseRows(
        features,
        dense[rows, features],
        np.searchsorted(rows, np.arange(len(dense) + 1)),
    )


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, label int")


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(0)
    dense = rng.standard_normal((12, 9)) * (rng.random((12, 9)) < 0.5)
    dense[[0, 5, 11]] = 0
    return (
        FactorisationMachine(
            np.array([0.3]), rng.standard_normal(9), rng.standard_normal((9, 3))
        ),
        dense,
    )


def test_linear_time_margins_match_pairwise_sum(machine_and_rows):
    model, dense = machine_and_rows
    dot_products = model.factors @ model.factors.T
    interactions = sum(
        dot_products[i, j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(9), 2)
    )
    assert model.margins(sparse(dense)) == pytest.approx(
        0.3 + dense @ model.weights + interactions
    )


def test_gradients_match_finite_differences(machine_and_rows):
    model, dense = machine_and_rows
    rows, labels = sparse(dense), np.arange(12) % 2

    def loss():
        return np.logaddexp(0, model.margins(rows) * (1 - 2 * labels)).mean()

    active_features, *gradients = model.gradients(rows, labels)
    assert len(active_features) == 9
    for params, gradient in zip((model.bias, model.weights, model.factors), gradients):
        for idx in np.ndindex(params.shape):
            base_loss = loss()
            params[idx] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(gradient[idx], abs=1e-4)


def test_factorisation_machine_learns_xor():
    rows = sparse(np.array([[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]]))
    labels = np.array([0, 1, 1, 0])
    assert fit_factorisation_machine(rows, labels, 4, FitSettings()).probabilities(
        rows
    ) == pytest.approx(labels, abs=0.15)


def test_features_are_independent_of_batching():
    texts = pa.array([text for _, text in EDGE_CASE_DOCS])
    metadata = pa.array([[f"size={i % 2}"] for i in range(len(texts))])
    batch = featurise(texts, metadata)
    for i in range(len(texts)):
        single, from_batch = featurise(
            texts[i : i + 1], metadata[i : i + 1]
        ), batch.take(np.array([i]))
        assert all(
            np.array_equal(left, right) for left, right in zip(single, from_batch)
        )
        assert (
            len(set(single.features)) == len(single.features)
            and METADATA_FEATURE_OFFSET <= single.features.max() < NUM_FEATURES
        )


def test_query_scores_all_documents_and_meets_held_out_recall(spark, sample_dir):
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert row_multiset((row.doc_id,) for row in rows) == row_multiset(
        read_table_rows(sample_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(correct) >= min_recall


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        queries,
        "fit_quality_model",
        lambda *args: fit_quality_model(*args, settings=FAST_FIT_SETTINGS),
    )
    scores = []
    for flip in (0, 1):
        docs_df = make_docs_df(spark, TRAINING_DOCS).selectExpr(
            "*", f"'{flip}' AS lang", f"'{flip}' AS source", "9L AS n_chars"
        )
        labels = [
            (doc_id, label ^ (flip and zlib.crc32(str(doc_id).encode()) % 5 == 0))
            for doc_id, label in LABELS
        ]
        docs_df.repartition(1 + 4 * flip).write.parquet(
            f"{tmp_path}/{flip}/documents.parquet"
        )
        create_small_dataframe(
            spark, labels, "doc_id bigint, quality int"
        ).write.parquet(f"{tmp_path}/{flip}/labels.parquet")
        scores.append(row_multiset(queries.quality_scores(spark, f"{tmp_path}/{flip}")))
    assert scores[0] == scores[1]


def test_handles_edge_case_rows_and_labels_with_capped_training_sample(cluster_like):
    docs_df = make_docs_df(
        cluster_like, TRAINING_DOCS + EDGE_CASE_DOCS, ["score", "label", "metadata"]
    )
    labels_df = make_labels_df(
        cluster_like,
        [*LABELS, *LABELS, (1, 0), (6, 1), (6, 0), (None, 1), (2, None), (999, 1)],
    )
    model = fit_quality_model(
        docs_df, labels_df, max_examples=40, settings=FAST_FIT_SETTINGS
    )
    rows = model.score(docs_df).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(TRAINING_DOCS + EDGE_CASE_DOCS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert scores[1] == scores[2] and all(
        (scores[doc_id] > 0.5) == label for doc_id, label in LABELS
    )
    assert row_multiset(model.keep(docs_df, 0.5)) == row_multiset(
        (*row[:2], *["junk"] * 3) for row in rows if row.score >= 0.5
    )


def test_scores_default_to_half_without_training_examples(spark):
    model = fit_quality_model(make_docs_df(spark, []), make_labels_df(spark, LABELS))
    assert model.score(make_docs_df(spark, [])).collect() == []
    assert {
        row.score for row in model.score(make_docs_df(spark, EDGE_CASE_DOCS)).collect()
    } == {0.5}
