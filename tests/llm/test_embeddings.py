import numpy as np
import pyarrow as pa
import pytest

from tests.llm.plain import row_multiset, find_components, min_id, read_table_rows
from wardlens.llm import queries
from wardlens.llm.cosines import close_pairs
from wardlens.llm.embeddings import cluster_embeddings
from wardlens.llm.projection_passes import required_passes
from wardlens.llm.vector_codes import Codes, quantize_vectors, possible_pairs
from wardlens.runtime import create_small_dataframe


def expected_groups(rows):
    """Compute the expected clusters by comparing all pairs. Vectors must be valid and have the same dimension."""
    unit_vectors = np.array([vector for _, vector in rows], np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    groups = find_components(range(len(rows)), np.argwhere(adjacency).tolist())
    group_ids = [
        min_id(rows[member][0] for member in groups[i]) for i in range(len(rows))
    ]
    return [
        (vec_id, degree - 1, group_id, vec_id == group_id)
        for (vec_id, _), degree, group_id in zip(rows, adjacency.sum(1), group_ids)
    ]


def random_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_embeddings_df(spark, rows, element_type="float"):
    df = create_small_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return df.selectExpr("*", "1 AS vector", "2 AS node")


def test_query_matches_all_pairs_reference(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert row_multiset(
        queries.embedding_near_duplicates(spark, sample_dir)
    ) == row_multiset(expected_groups(rows))


def test_small_window_finds_borderline_pairs_chains_and_all_edges_of_large_clusters(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((900, 32)))
    vectors += [
        random_vector_at_cosine(rng, vector, 0.9505) for vector in vectors[:150]
    ]
    vectors += [
        random_vector_at_cosine(rng, vector, 0.9495) for vector in vectors[150:250]
    ]
    vectors += [
        random_vector_at_cosine(rng, vectors[300], rng.uniform(0.96, 0.999))
        for _ in range(400)
    ]
    vectors += [vectors[301]] * 150 + [3 * vectors[301], vectors[-1]]
    for _ in range(40):
        vectors.append(random_vector_at_cosine(rng, vectors[-1], 0.96))
    rows = list(
        zip(rng.permutation(9999).tolist(), np.array(vectors, np.float32).tolist())
    )
    assert row_multiset(
        cluster_embeddings(make_embeddings_df(spark, rows), window=64)
    ) == row_multiset(expected_groups(rows))


def test_counts_all_edges_of_loose_cluster_spanning_many_blocks(spark):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(8)
    vectors = [
        random_vector_at_cosine(rng, centre, rng.uniform(0.95, 0.99))
        for _ in range(5000)
    ]
    rows = list(enumerate(np.array(vectors + vectors[:50], np.float32).tolist()))
    assert row_multiset(
        cluster_embeddings(make_embeddings_df(spark, rows), window=200)
    ) == row_multiset(expected_groups(rows))


def test_near_threshold_pairs_fall_back_to_full_precision_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((300, 48)))
    vectors += [
        random_vector_at_cosine(rng, vector, 0.95 + (-1) ** i * 1e-10)
        for i, vector in enumerate(vectors)
    ]
    rows = list(enumerate(np.array(vectors).tolist()))
    assert sum(degree for _, degree, _, _ in expected_groups(rows)) == 300
    assert row_multiset(
        cluster_embeddings(make_embeddings_df(spark, rows, "double"), window=128)
    ) == row_multiset(expected_groups(rows))


@pytest.mark.parametrize("length", [2, 64, 1536])
@pytest.mark.parametrize("threshold", [0.5, 0.95, 0.99999])
@pytest.mark.parametrize("leading_scale", [1, 300])
def test_quantized_filter_never_drops_true_pairs_or_confirms_false_ones(
    length, threshold, leading_scale
):
    rng = np.random.default_rng(length)
    left = rng.standard_normal((300, length)) * np.append(
        leading_scale, np.ones(length - 1)
    )
    angles = np.arccos(threshold) + rng.choice([-1, 1], len(left)) * 10 ** rng.uniform(
        -8, -0.5, len(left)
    )
    right = np.array(
        [
            random_vector_at_cosine(rng, vector, cosine)
            for vector, cosine in zip(left, np.cos(angles))
        ]
    )
    codes = (
        Codes.of(pa.record_batch(quantize_vectors(vectors)))
        for vectors in (left, right)
    )
    left_idx, right_idx, confirmed = possible_pairs(*codes, threshold)
    true_pairs = set(zip(*close_pairs(left, right, threshold)))
    assert true_pairs and set(
        zip(left_idx[confirmed], right_idx[confirmed])
    ) <= true_pairs <= set(zip(left_idx, right_idx))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[
            (20, [1.0, 1.0]),
            (20, [1.0, 1.0]),
            (21, [1e300, 1e300]),
            (22, [1e-300, 1e-300]),
            (None, [2.0, 2.1]),
        ],
        *[(30, [-1.0, -1.0]), (31, [1.0, 1.0, 0.0]), (None, [5.0])],
    ]
    assert row_multiset(
        cluster_embeddings(make_embeddings_df(spark, rows, "double"))
    ) == row_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 30, 31]),
            *((vec_id, 4, 20, vec_id == 20) for vec_id in (20, 20, 21, 22, None)),
            (None, 0, None, False),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [])).collect() == []


@pytest.mark.parametrize("first, links", [(19.0, 1), (19.0 - 1e-11, 0)])
def test_similarity_threshold_is_inclusive_lower_bound(first, links):
    left_idx, _ = close_pairs(
        np.array([[1.0, 0, 0, 0, 0]]), np.array([[first, 5, 3, 2, 1]]), 0.95
    )
    assert len(left_idx) == links


def test_required_passes_grow_with_table_size():
    counts = [
        required_passes(num_vectors, 512, 0.95, 1e-4)
        for num_vectors in (0, 513, 10**4, 10**6, 10**9)
    ]
    assert counts == sorted(counts) and counts[0] == 1 and counts[-1] < 100
