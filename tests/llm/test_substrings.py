import hashlib
import random

import numpy as np
import pytest

from tests.llm.plain import (
    EDGE_CASE_DOCS,
    row_multiset,
    make_docs_df,
    random_text,
    read_table_rows,
    remove_duplicate_substrings,
)
from wardlens.llm import queries
from wardlens.llm.arrays import mix64
from wardlens.llm.recompression import compute_anchors, levels
from wardlens.llm.substrings import remove_repeated_passages

COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def make_overlapping_docs(seed: int, window: int) -> list[tuple[int, str]]:
    """Generate documents mixing shared passages of about ``window`` words, repeating patterns and random words."""
    rng = random.Random(seed)
    source_words = random_text(seed, 30 * window, 40).split()

    def random_fragment() -> str:
        start = rng.randrange(len(source_words))
        size = rng.randint(window - 1, window + 3)
        return rng.choice(
            [" ".join(source_words[start : start + size])] * 3
            + ["x " * size, "a b " * size, random_text(start, 3)]
        )

    return [
        (
            rng.randrange(-40, 40),
            "\n".join(random_fragment() for _ in range(rng.randrange(6))),
        )
        for _ in range(150)
    ]


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    rows = remove_duplicate_substrings(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 13
    )
    hashed_rows = (
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in rows
    )
    assert row_multiset(queries.repeated_passages(spark, sample_dir)) == row_multiset(
        hashed_rows
    )


@pytest.mark.parametrize(
    "window, shard_bytes", [(13, 2000), (13, 1 << 20), (50, 5000), (1, 2000)]
)
def test_removes_duplicates_within_and_across_shards(cluster_like, window, shard_bytes):
    repetitive_docs = [(None, "x " * 99), (-50, "x " * 999), (50, "x " * 999)]
    docs = [
        *make_overlapping_docs(window, window),
        *EDGE_CASE_DOCS,
        *repetitive_docs,
        (60, random_text(8, 30)),
    ]
    docs_df = make_docs_df(cluster_like, docs, ["shard", "n_words"])
    result = remove_repeated_passages(docs_df, window, shard_bytes=shard_bytes)
    assert row_multiset(result.select(*COLUMNS)) == row_multiset(
        remove_duplicate_substrings(docs, window)
    )


def test_text_and_spans_match_hand_computed_example(spark):
    docs = [(1, "a b c d a b c"), (2, "z a b c\td y b c d"), (3, "d y b"), (4, "A b c")]
    rows = sorted(
        remove_repeated_passages(make_docs_df(spark, docs), window=3).collect()
    )
    assert [(row.text, [tuple(span) for span in row.spans]) for row in rows] == [
        ("a b c d a b c", []),
        ("z y", [(1, 5), (6, 9)]),
        ("", [(0, 3)]),
        ("A b c", []),
    ]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_documents(spark, docs):
    assert row_multiset(
        remove_repeated_passages(make_docs_df(spark, docs)).select(*COLUMNS)
    ) == row_multiset(remove_duplicate_substrings(docs, 13))


@pytest.mark.parametrize(
    "alphabet, window, anchor_words", [(2, 13, 5), (3, 9, 2), (5, 6, 1), (2, 16, 16)]
)
def test_equal_windows_get_equal_anchors_in_any_context(alphabet, window, anchor_words):
    words = np.random.default_rng(0).integers(1, alphabet + 1, 60_000).astype(np.uint64)
    starts = np.arange(len(words) - window + 1)
    seen = {}
    for start, anchor in zip(
        starts, compute_anchors(mix64(words), starts, window, anchor_words)
    ):
        assert (
            seen.setdefault(words[start : start + window].tobytes(), anchor) == anchor
        )


def test_long_windows_are_recompressed_over_multiple_levels():
    words = mix64(np.arange(1, 5001, dtype=np.uint64))
    sizes = [len(level.names) for level in levels(words, np.arange(4951), 50, 5)]
    assert len(sizes) > 5 and all(
        current < 0.85 * previous for previous, current in zip(sizes, sizes[1:])
    )
