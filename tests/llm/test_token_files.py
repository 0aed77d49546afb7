import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.llm.plain import (
    EDGE_CASE_DOCS,
    row_multiset,
    make_docs_df,
    ids_crc,
    random_text,
    read_table_rows,
    token_ids,
)
from wardlens.llm import queries, rans
from wardlens.llm.token_files import read_tokens, write_tokens
from wardlens.llm.token_format import TokenFile, write_token_file
from wardlens.llm.tokenizer import TokenizerFile

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SKEWED_IDS = (
    np.random.default_rng(0).zipf(1.4, 200_000).clip(max=70_000).astype(np.uint32)
)


def serialize_token_ids(ids, block_tokens):
    stream = pa.BufferOutputStream()
    write_token_file(stream, pa.array([1]), np.array([len(ids)]), ids, block_tokens)
    return bytearray(stream.getvalue())


def opened(content):
    return TokenFile(pa.BufferReader(bytes(content)), "test file")


def test_round_trip_query_returns_all_documents_in_order(spark, sample_dir):
    expected_rows, offset = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = [*token_ids(BYTE_TOKENIZER_FILE, text), 2]
        expected_rows.append((doc_id, offset, len(ids), ids_crc(ids)))
        offset += len(ids)
    assert row_multiset(
        queries.token_file_round_trip(spark, sample_dir)
    ) == row_multiset(expected_rows)


def test_edge_case_rows_round_trip_across_files_blocks_and_splits(
    cluster_like, tmp_path
):
    docs = [
        *EDGE_CASE_DOCS,
        *((doc_id, random_text(doc_id, 200)) for doc_id in range(99, 20, -1)),
    ]
    docs_df = make_docs_df(cluster_like, docs, ["tie", "start"])
    manifest = write_tokens(
        docs_df,
        TokenizerFile.load(BYTE_TOKENIZER_FILE),
        str(tmp_path),
        2,
        file_tokens=3000,
        block_tokens=500,
    )
    assert manifest.count() == len(list(tmp_path.glob("*.rans"))) > 8
    rows = (
        read_tokens(cluster_like, str(tmp_path), split_tokens=1700)
        .orderBy("start")
        .collect()
    )
    assert row_multiset((row.doc_id, *row.ids) for row in rows) == row_multiset(
        (doc_id, *token_ids(BYTE_TOKENIZER_FILE, text), 2) for doc_id, text in docs
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()


def test_task_retry_after_partial_write_leaves_no_orphan_files(spark, tmp_path):
    class FlakyTokenizerFile(TokenizerFile):
        def encode(self, texts, end_id=None):
            if TaskContext.get().attemptNumber() == 0 and any(tmp_path.glob("*.rans")):
                (tmp_path / ".died").touch()
                raise InterruptedError
            return super().encode(texts, end_id)

    docs = [(doc_id, random_text(doc_id, 200)) for doc_id in range(30)]
    manifest = write_tokens(
        make_docs_df(spark, docs),
        FlakyTokenizerFile.load(BYTE_TOKENIZER_FILE),
        str(tmp_path),
        2,
        file_tokens=2000,
    )
    assert (tmp_path / ".died").exists() and manifest.count() == len(
        list(tmp_path.glob("*.rans"))
    )
    rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in rows] == [
        (doc_id, [*token_ids(BYTE_TOKENIZER_FILE, text), 2]) for doc_id, text in docs
    ]


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        write_tokens(
            make_docs_df(spark, []),
            TokenizerFile.load(BYTE_TOKENIZER_FILE),
            str(tmp_path),
            2,
        ).collect()
        == []
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "ids", [SKEWED_IDS, SKEWED_IDS[:1], SKEWED_IDS[:65], np.zeros(5000, np.uint8)]
)
def test_token_ranges_decode_independently(ids):
    token_file = opened(serialize_token_ids(ids, 1000))
    for start, end in (
        (0, len(ids)),
        (len(ids) // 3, len(ids) // 2 + 1),
        (len(ids) - 1, len(ids)),
    ):
        assert np.array_equal(token_file.read(start, end), ids[start:end])


def test_encoded_size_is_within_one_percent_of_entropy():
    _, symbols, counts = np.unique(SKEWED_IDS, return_inverse=True, return_counts=True)
    blocks = rans.encode_blocks(
        symbols.reshape(5, -1, 16), rans.normalize_frequencies(counts)
    )
    assert (
        8 * sum(map(len, blocks))
        < 1.01 * -(counts * np.log2(counts / counts.sum())).sum()
    )


def test_corruption_is_detected_and_intact_blocks_remain_readable():
    # Deliberately corrupt the file: first its last block, then its index.
    content = serialize_token_ids(SKEWED_IDS, 1 << 14)
    content[-100] ^= 1
    assert np.array_equal(opened(content).read(0, 100_000), SKEWED_IDS[:100_000])
    with pytest.raises(ValueError, match="block 12 fails its checksum"):
        opened(content).read(0, len(SKEWED_IDS))
    with pytest.raises(ValueError, match="its size"):
        opened(content[:-4])
    content[50] ^= 1
    with pytest.raises(ValueError, match="its index fails"):
        opened(content)
