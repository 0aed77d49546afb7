from pyspark.sql import functions as F

from tests.llm.plain import (
    EDGE_CASE_DOCS,
    row_multiset,
    make_docs_df,
    read_table_rows,
    token_ids,
)
from wardlens.llm import queries, token_counts
from wardlens.llm.token_counts import TokenCountCache, count_tokens
from wardlens.llm.tokenizer import TokenizerFile

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


def expected_token_counts(docs, tokenizer_name=BYTES):
    return [
        (doc_id, len((text or "").encode()), len(token_ids(tokenizer_name, text)))
        for doc_id, text in docs
    ]


def test_token_counts_query_matches_reference_tokenizer(spark, sample_dir):
    rows = expected_token_counts(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert row_multiset(queries.token_counts(spark, sample_dir)) == row_multiset(
        (*row, row[2] > 512) for row in rows
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(cluster_like, tmp_path):
    tokenizer_file = TokenizerFile.load(BYTES)
    cache = TokenCountCache(cluster_like, str(tmp_path), tokenizer_file)
    first_run_df = count_tokens(
        make_docs_df(cluster_like, EDGE_CASE_DOCS, ["digest", "n_tokens", "content"]),
        tokenizer_file,
        str(tmp_path),
    )
    assert row_multiset(first_run_df) == row_multiset(
        (*row, False) for row in expected_token_counts(EDGE_CASE_DOCS)
    )
    n_distinct = len({text or "" for _, text in EDGE_CASE_DOCS})
    assert cache.read().count() == n_distinct

    extended_docs = [*EDGE_CASE_DOCS, (20, "a new text"), (21, "a new text")]
    second_run_df = count_tokens(
        make_docs_df(cluster_like, extended_docs), tokenizer_file, str(tmp_path)
    )
    assert row_multiset(second_run_df) == row_multiset(
        (*row, row[0] not in (20, 21)) for row in expected_token_counts(extended_docs)
    )
    assert cache.read().count() == n_distinct + 1


def test_cached_counts_are_deduplicated_and_scoped_to_tokenizer(spark, tmp_path):
    tokenizer_file = TokenizerFile.load(BYTES)
    docs_df = make_docs_df(spark, [(1, "Some Text")])
    duplicate_entries_df = spark.range(2).selectExpr(
        "unhex(sha2('some text', 256)) AS digest", "999L AS n_tokens"
    )
    TokenCountCache(spark, str(tmp_path), tokenizer_file).append(duplicate_entries_df)
    assert row_multiset(
        count_tokens(docs_df, tokenizer_file, str(tmp_path), F.lower)
    ) == row_multiset([(1, 9, 999, True)])
    assert row_multiset(
        count_tokens(docs_df, TokenizerFile.load(WORDS), str(tmp_path), F.lower)
    ) == row_multiset([(1, 9, 2, False)])


def test_parquet_input_is_tokenized_in_place(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(token_counts, "_count_by_join")
    tokenizer_file = TokenizerFile.load(BYTES)
    text_expr = "IF(id % 3 = 0, 'a common text', string(id div 100)) AS text"
    spark.range(0, 150_000, 1, 2).selectExpr("id AS doc_id", text_expr).write.parquet(
        f"{tmp_path}/docs"
    )
    counts = (
        count_tokens(
            spark.read.parquet(f"{tmp_path}/docs"), tokenizer_file, f"{tmp_path}/cache"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    expected_counts = [len(token_ids(BYTES, str(number))) for number in range(1500)]
    assert counts["n_tokens"].to_pylist() == [
        expected_counts[doc_id // 100] if doc_id % 3 else 3 for doc_id in range(150_000)
    ]
    assert (
        TokenCountCache(spark, f"{tmp_path}/cache", tokenizer_file).read().count()
        == 1501
    )


def test_rows_that_move_between_scans_are_counted_exactly_once(
    spark, tmp_path, monkeypatch
):
    def count_with_odd_ids_shifted(texts, misses, tokenizer):
        return original_count_in_place(
            texts.withColumn("stretch", F.expr("stretch + int(doc_id % 2 <=> 1)")),
            misses,
            tokenizer,
        )

    tokenizer_file = TokenizerFile.load(BYTES)
    original_count_in_place = token_counts._count_in_place
    monkeypatch.setattr(token_counts, "_count_in_place", count_with_odd_ids_shifted)
    counts = count_tokens(
        make_docs_df(spark, EDGE_CASE_DOCS), tokenizer_file, str(tmp_path)
    )
    assert row_multiset(counts) == row_multiset(
        (*row, False) for row in expected_token_counts(EDGE_CASE_DOCS)
    )
    assert TokenCountCache(spark, str(tmp_path), tokenizer_file).read().count() == len(
        {text or "" for _, text in EDGE_CASE_DOCS}
    )


def test_empty_input_returns_no_counts(spark, tmp_path):
    assert (
        count_tokens(
            make_docs_df(spark, []), TokenizerFile.load(BYTES), str(tmp_path)
        ).collect()
        == []
    )
