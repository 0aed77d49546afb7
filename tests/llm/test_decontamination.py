import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.plain import (
    EDGE_CASE_DOCS,
    row_multiset,
    contamination_rows,
    make_docs_df,
    random_text,
    read_table_rows,
)
from wardlens.llm import queries
from wardlens.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from wardlens.llm.fm_index import FMIndex, suffix_array
from wardlens.runtime import create_small_dataframe

BENCHMARK_ITEM = random_text(70, 20)
BENCHMARK_NGRAM = " ".join(BENCHMARK_ITEM.split()[2:15])
BENCHMARK = [
    (2, BENCHMARK_ITEM),
    (10, BENCHMARK_NGRAM),
    (10, BENCHMARK_NGRAM),
    (3, "Red Fox!"),
    (4, "fox"),
    (5, None),
    (6, "?!"),
    (None, "one"),
]
CONTAMINATION_DOCS = [
    (30, f"{random_text(1, 100)} {BENCHMARK_ITEM.upper().replace(' ', ', ')}"),
    (31, f"{BENCHMARK_NGRAM} {random_text(2, 247)}"),
    (32, f"{BENCHMARK_NGRAM} {random_text(2, 248)}"),
    (33, BENCHMARK_NGRAM.rpartition(" ")[0]),
    (34, BENCHMARK_NGRAM.rpartition(" ")[2]),
    (35, "red fox " * 500),
    (36, "redfox RÉD foxes"),
]


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 3), max_size=99),
    st.lists(st.integers(0, 4), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_fm_index_matches_naive_search(text, pattern, sample_every):
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    index = FMIndex(np.array(text, np.int64), sample_every)
    size = np.array([len(pattern)])
    (first,), (count,) = index.search(np.array(pattern), size, size)
    positions = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == positions


def test_query_matches_ngram_reference(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in contamination_rows(
            docs, items
        )
    ]
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert row_multiset(result_df) == row_multiset(expected) and any(
        row[-1] for row in expected
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "items, shard_bytes", [(BENCHMARK, 1), (BENCHMARK, 1 << 20), ([], 1 << 20)]
)
def test_handles_edge_cases_short_items_and_threshold_boundary(
    spark, items, shard_bytes
):
    docs_df = make_docs_df(
        spark, EDGE_CASE_DOCS + CONTAMINATION_DOCS, ["n_hit", "fields", "contaminated"]
    )
    docs_df = docs_df.coalesce(1).sortWithinPartitions("doc_id")
    rows = find_contamination(
        docs_df, make_benchmark_df(spark, items), shard_bytes=shard_bytes
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"]), row.contaminated)
        for row in rows
    )
    assert row_multiset(actual) == row_multiset(
        contamination_rows(EDGE_CASE_DOCS + CONTAMINATION_DOCS, items)
    )


def test_searches_all_blocks_of_large_benchmark(spark):
    items = [(item_id, random_text(item_id, 60)) for item_id in range(100, 8100)]
    docs = [
        (1, " ".join(text for _, text in items[::400])),
        (2, items[-1][1]),
        (3, random_text(3, 60)),
    ]
    rows = find_contamination(
        make_docs_df(spark, docs), make_benchmark_df(spark, items)
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"]), row.contaminated)
        for row in rows
    )
    assert row_multiset(actual) == row_multiset(contamination_rows(docs, items))


def test_clean_rows_stay_unchanged(spark):
    clean_df = drop_contaminated(
        make_docs_df(spark, EDGE_CASE_DOCS + CONTAMINATION_DOCS, ["findings"]),
        make_benchmark_df(spark, BENCHMARK),
    )
    assert row_multiset(clean_df) == row_multiset(
        (*row, "junk")
        for row in EDGE_CASE_DOCS + CONTAMINATION_DOCS
        if row[0] not in (4, 30, 31, 35)
    )


def test_merges_overlapping_matches_and_removes_spans(spark):
    docs_df = make_docs_df(
        spark, [(1, "Café: RED, fox fox; and a Fox."), (2, None), (3, "clean")]
    )
    rows = sorted(
        remove_spans(
            find_contamination(docs_df, make_benchmark_df(spark, BENCHMARK))
        ).collect()
    )
    assert [(row.text, [tuple(span) for span in row.spans]) for row in rows] == [
        ("Café: ; and a .", [(7, 19), (27, 30)]),
        (None, []),
        ("clean", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_contamination(
            make_docs_df(spark, []), make_benchmark_df(spark, BENCHMARK)
        ).collect()
        == []
    )
