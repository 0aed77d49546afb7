import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.plain import (
    EDGE_CASE_DOCS,
    row_multiset,
    make_docs_df,
    find_components,
    random_text,
    simhash_rows,
    read_table_rows,
)
from tests.support import get_executed_plan
from wardlens.llm import components, queries
from wardlens.llm.components import connected_components, spanning_edges
from wardlens.llm.hamming_join import PopcountGrid, hamming_edges
from wardlens.llm.simhash import drop_near_duplicates, find_simhash_groups
from wardlens.runtime import create_small_dataframe

BASE_TEXT = random_text(1, 900)
NEAR_DUPLICATES = [
    (30, BASE_TEXT),
    (31, BASE_TEXT.upper()),
    (32, f"{BASE_TEXT} more"),
    (29, BASE_TEXT.replace(" ", "\n", 9)),
    (None, BASE_TEXT),
]


def flip_random_bits(
    rng: random.Random, value: int, num_bits: int, prefix_bits: int = 64
) -> int:
    return value ^ sum(
        1 << (63 - bit) for bit in rng.sample(range(prefix_bits), num_bits)
    )


def test_query_matches_all_pairs_reference(spark, sample_dir):
    expected = simhash_rows(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    assert row_multiset(
        queries.simhash_near_duplicates(spark, sample_dir)
    ) == row_multiset(expected)


def test_groups_edge_case_rows_by_text(cluster_like):
    docs = EDGE_CASE_DOCS + NEAR_DUPLICATES
    result_df = find_simhash_groups(
        make_docs_df(cluster_like, docs, ["fingerprint", "root", "identity"])
    )
    assert row_multiset(result_df) == row_multiset(simhash_rows(docs))


def test_keeps_one_row_per_group_and_shuffles_text_once(cluster_like):
    deduped_df = drop_near_duplicates(
        make_docs_df(cluster_like, EDGE_CASE_DOCS + NEAR_DUPLICATES, ["identity"])
    )
    expected_docs = [EDGE_CASE_DOCS[i] for i in (0, 3, 4, 5, 7, 8, 10)] + [
        NEAR_DUPLICATES[3]
    ]
    assert row_multiset(deduped_df) == row_multiset(
        (*row, "junk") for row in expected_docs
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?:cast\()?identity_",
                get_executed_plan(deduped_df),
            )
        )
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_groups(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "segments, overlapping",
    [(2, False), (8, True), (16, False), (32, False), (32, True)],
)
@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_points_within_radius_share_grid_cell(radius, segments, overlapping):
    rng = random.Random(radius)
    grid = PopcountGrid(radius, segments, overlapping)
    width = 64 // segments
    originals = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(1500))]
    perturbed = [
        flip_random_bits(rng, value, radius, rng.choice([8, 40, 64]))
        for value in originals
    ]
    points = [
        grid.embed(np.array(values, np.uint64)) for values in (originals, perturbed)
    ]
    cell_assignments = [
        {pair for rows, cells in grid.cells(side) for pair in zip(rows, cells)}
        for side in points
    ]
    assert {row for row, _ in cell_assignments[0] & cell_assignments[1]} == set(
        range(len(originals))
    )

    def popcounts(value):
        return np.array(
            [
                (value >> shift & 2**width - 1).bit_count()
                for shift in range(0, 64, width)
            ]
        )

    manhattan = [
        abs(popcounts(left) - popcounts(right)).sum()
        for left, right in zip(originals, perturbed)
    ]
    assert np.bitwise_count(points[0] ^ points[1]).tolist() == manhattan


@pytest.mark.parametrize("overlapping", [False, True])
def test_tiling_skewed_cells_preserves_connectivity(cluster_like, overlapping):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(3)]
    unsigned = {
        flip_random_bits(rng, centre, rng.randrange(3, 9), 26)
        for centre in centres
        for _ in range(150)
    }
    values = np.array(sorted(unsigned), np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_dataframe(
        cluster_like, [(value,) for value in values], "fingerprint bigint"
    )
    edges = hamming_edges(
        fingerprints_df, PopcountGrid(4, overlapping=overlapping), block=16
    ).collect()
    pairs = [
        (left, right)
        for left, right in combinations(values, 2)
        if ((left ^ right) % 2**64).bit_count() <= 4
    ]
    assert len(pairs) > 20
    assert find_components(values, edges) == find_components(values, pairs)


def test_connected_components_handles_long_chains_and_star_graph(cluster_like):
    nodes = random.Random(1).sample(range(-500, 500), 700)
    chains = [*zip(nodes[:299], nodes[1:300]), *zip(nodes[300:399], nodes[301:400])]
    edges = [*chains, *((nodes[400], node) for node in nodes[400:]), *chains[:9]]
    roots_df = connected_components(
        create_small_dataframe(cluster_like, edges, "one bigint, other bigint")
    )
    groups = find_components(nodes, edges)
    assert row_multiset(roots_df) == row_multiset(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )


def test_spanning_edges_preserve_connectivity_across_batches(monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 40)
    batches = [
        tuple(np.random.default_rng(seed).integers(0, 15 if seed < 9 else 400, (2, 15)))
        for seed in range(20)
    ]
    reduced_edges = [
        pair
        for edges in spanning_edges(batches)
        for pair in zip(edges["node"], edges["root"])
    ]
    assert find_components(range(400), reduced_edges) == find_components(
        range(400), (pair for batch in batches for pair in zip(*batch))
    )
