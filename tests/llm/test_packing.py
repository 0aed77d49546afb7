import random
from collections import Counter, defaultdict

import pytest

from tests.llm.plain import (
    EDGE_CASE_DOCS,
    row_multiset,
    make_docs_df,
    ids_crc,
    read_table_rows,
    token_ids,
)
from wardlens.llm import queries
from wardlens.llm.packing import assemble_sequences, pack_documents
from wardlens.llm.packing_plan import plan_packing, round_up_lengths, select_best_plan
from wardlens.llm.tokenizer import TokenizerFile

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def expected_chunks(docs, capacity):
    for doc_id, text in docs:
        ids = [*token_ids(WORD_TOKENIZER_FILE, text), 1]
        for chunk_idx, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_idx, start, len(ids[start : start + capacity]), ids_crc(
                ids[start : start + capacity]
            )


def validated_sequence_lengths(placements, capacity):
    """Return token counts per sequence, asserting (sequence, offset, length) placements fit with no gap or overlap."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id] <= capacity - length
        seq_lengths[sequence_id] += length
    return seq_lengths


def count_sequences(plan):
    return max(entry.first_sequence + entry.sequences for entry in plan)


def test_query_packs_all_chunks_within_one_percent_of_lower_bound(spark, sample_dir):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert row_multiset(row[:5] for row in rows) == row_multiset(
        expected_chunks(
            read_table_rows(sample_dir, "documents", "doc_id", "text"), 4096
        )
    )
    seq_lengths = validated_sequence_lengths(
        ((row.sequence_id, row.offset, row.length) for row in rows), 4096
    )
    assert len(seq_lengths) <= 1.01 * sum(seq_lengths.values()) / 4096 + 1


def test_assembles_sequences_with_edge_cases_and_skewed_lengths(cluster_like):
    docs = [
        *EDGE_CASE_DOCS,
        (20, "a " * 63),
        (21, "a " * 64),
        *[(22, "the same five words again")] * 200,
    ]
    docs_df = make_docs_df(cluster_like, docs, ["length", "rank", "piece"])
    chunks_df = pack_documents(
        docs_df, TokenizerFile.load(WORD_TOKENIZER_FILE), 64, 1, keep_ids=True
    )
    rows = chunks_df.collect()
    assert row_multiset(row[:5] for row in rows) == row_multiset(
        expected_chunks(docs, 64)
    )
    seq_lengths = validated_sequence_lengths(
        ((row.sequence_id, row.offset, row.length) for row in rows), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(chunks_df).collect()
    }
    assert {
        sequence_id: len(ids) for sequence_id, ids in sequences.items()
    } == seq_lengths
    assert all(
        ids_crc(sequences[row.sequence_id][row.offset :][: row.length]) == row.ids_crc32
        for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_docs_df(spark, []), TokenizerFile.load(WORD_TOKENIZER_FILE), 64, 1
        ).collect()
        == []
    )


def test_lengths_round_up_to_max_of_equal_size_groups():
    groups = round_up_lengths([(90, 1), (80, 4), (70, 2), (60, 1)], 3)
    assert {size: list(runs) for size, runs in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 2), (70, 1)],
        70: [(70, 1), (60, 1)],
    }


@pytest.mark.parametrize("seed", range(30))
def test_plan_assigns_each_chunk_exactly_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 100, 512])
    histogram = Counter(
        rng.randint(1 + seed % 3 * capacity // 4, capacity)
        for _ in range(rng.randint(1, 900))
    )
    placements = [
        (
            entry.first_sequence + sequence,
            entry.offset + copy * entry.length,
            entry.length,
        )
        for entry in plan_packing(
            histogram, capacity, rng.choice([1, 5, 64]), rng.choice([0.05, 0.2])
        )
        for sequence in range(entry.sequences)
        for copy in range(entry.copies)
    ]
    assert Counter(length for _, _, length in placements) == histogram
    seq_lengths = validated_sequence_lengths(placements, capacity)
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))


def test_configuration_packing_is_optimal_where_best_fit_is_not():
    billion = 10**9
    histogram = {51: 6 * billion, 27: 6 * billion, 26: 6 * billion, 23: 12 * billion}
    assert count_sequences(plan_packing(histogram, 100, 5, 0.2)) == 9 * billion
    assert count_sequences(plan_packing(histogram, 100, 5, 1.0)) == 11 * billion


def test_large_chunk_threshold_adapts_to_length_distribution():
    exact_fit = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(select_best_plan(exact_fit, 100, 5, [0.4, 0.2])) == 900
    rng = random.Random(0)
    mostly_short = Counter(
        int(rng.lognormvariate(6.7, 1)) % 4096 + 1 for _ in range(100_000)
    )
    count_at_low, count_at_high = (
        count_sequences(plan_packing(mostly_short, 4096, 384, threshold))
        for threshold in (0.25, 0.4)
    )
    assert (
        count_sequences(select_best_plan(mostly_short, 4096, 384, [0.25, 0.4]))
        == count_at_high
        < count_at_low
    )
