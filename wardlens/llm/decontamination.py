"""Detect benchmark contamination in training documents using an FM-index per corpus shard.

Documents are never shuffled. Each task indexes one shard of its input at a time and searches it for all benchmark
n-grams. The benchmark is read in batches from shared storage, so it is neither collected nor broadcast.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm import arrays
from wardlens.llm.arrays import Words
from wardlens.llm.execution import (
    make_text_udf,
    unique_column_name,
    utf8_bytes,
    with_struct_fields,
)
from wardlens.llm.files import qualify_path, locate
from wardlens.llm.fm_index import FMIndex
from wardlens.runtime import new_scratch_dir

BENCHMARK_BLOCK_BYTES = 1 << 20
# Separator token appended to each document so that no match spans two documents. Word token IDs start after it.
END_OF_DOCUMENT = 1
FINDINGS_SCHEMA = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: bigint, end: bigint>>>"


def _tokenize_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words (runs of digits, lowercased ASCII letters and non-ASCII characters) and text byte offsets."""
    data, offsets = arrays.text_buffers(texts)
    data = arrays.lower_ascii(data)
    return (
        arrays.find_words(
            data,
            offsets,
            (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80),
        ),
        offsets,
    )


def _read_benchmark_batches(folder: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = locate(folder)
    batches = ds.dataset(path, filesystem=filesystem).to_batches(
        batch_size=1024, use_threads=False, batch_readahead=1, fragment_readahead=1
    )
    return arrays.rebatch(batches, "text", BENCHMARK_BLOCK_BYTES)


def _ngram_windows(
    offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's item index, end and length. A non-empty item shorter than ``window`` is one n-gram."""
    sizes = np.diff(offsets)
    lengths = np.minimum(sizes, window)
    counts = (sizes - lengths + 1) * (sizes > 0)
    items = np.repeat(np.arange(len(sizes)), counts)
    return items, arrays.concat_ranges(offsets[:-1] + lengths, counts), lengths[items]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort ``(left, right)`` pairs. Values must be below 2 ** 31."""
    pairs = np.unique((left << 32) | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


class _ShardIndex:
    """An FM-index over one shard of documents that accumulates matched words and benchmark items."""

    def __init__(self, texts: pa.Array) -> None:
        self.words, self.byte_borders = _tokenize_words(texts)
        encoded = self.words.values.dictionary_encode()
        self.vocabulary = encoded.dictionary
        token_ids = encoded.indices.to_numpy() + END_OF_DOCUMENT + 1
        self.index = FMIndex(
            np.insert(token_ids, self.words.borders[1:], END_OF_DOCUMENT)
        )
        self.document_starts = self.words.borders[:-1] + np.arange(len(texts))
        self.hit = np.zeros(len(token_ids), bool)
        self.items = [set() for _ in range(len(texts))]

    def search(self, batch: pa.RecordBatch, window: int) -> None:
        query, _ = _tokenize_words(batch["text"])
        token_ids = (
            pc.add(pc.index_in(query.values, self.vocabulary), END_OF_DOCUMENT + 1)
            .fill_null(0)
            .to_numpy()
        )
        items, ends, lengths = _ngram_windows(query.borders, window)
        first_rows, counts = self.index.search(token_ids, ends, lengths)
        items, lengths, first_rows, counts = (
            column[counts > 0] for column in (items, lengths, first_rows, counts)
        )
        if not len(items):
            return
        # Identical n-grams share the same index rows, so locate each once regardless of how many items contain it.
        _, unique_idx, ngram_ids = np.unique(
            (first_rows << 32) | lengths, return_index=True, return_inverse=True
        )
        match_ngrams = np.repeat(np.arange(len(unique_idx)), counts[unique_idx])
        positions = self.index.locate(
            arrays.concat_ranges(first_rows[unique_idx], counts[unique_idx])
        )
        match_docs = np.searchsorted(self.document_starts, positions, side="right") - 1
        match_starts = positions - match_docs
        self.hit |= arrays.spans_to_mask(
            match_starts,
            match_starts + lengths[unique_idx][match_ngrams],
            len(self.hit),
        )
        self._credit(
            batch["item_id"],
            _distinct_pairs(ngram_ids, items),
            _distinct_pairs(match_ngrams, match_docs),
        )

    def _credit(
        self, item_ids: pa.Array, ngram_items: tuple, ngram_docs: tuple
    ) -> None:
        """Record the benchmark items that share an n-gram with each document."""
        ids = item_ids.to_pylist()
        items_by_ngram = {}
        for ngram, item in zip(*(column.tolist() for column in ngram_items)):
            items_by_ngram.setdefault(ngram, set()).add(ids[item])
        for ngram, doc in zip(*(column.tolist() for column in ngram_docs)):
            self.items[doc] |= items_by_ngram[ngram]

    def findings(self) -> pa.Array:
        starts, ends = arrays.mask_to_spans(self.hit, self.words.borders)
        return arrays.struct_array(
            n_words=np.diff(self.words.borders),
            n_hit=arrays.segment_sums(self.hit, self.words.borders),
            items=pa.array(
                [sorted(item_ids - {None}) for item_ids in self.items],
                pa.list_(pa.string()),
            ),
            spans=arrays.group_spans_by_segment(
                self.words.starts[starts], self.words.ends[ends - 1], self.byte_borders
            ),
        )


def _search_shard(texts: pa.Array, benchmark_folder: str, window: int) -> pa.Array:
    shard = _ShardIndex(texts)
    for batch in _read_benchmark_batches(benchmark_folder):
        shard.search(batch, window)
    return shard.findings()


def _findings_column(benchmark: DataFrame, window: int, shard_bytes: int) -> Column:
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = benchmark.sparkSession
    folder = qualify_path(spark, new_scratch_dir(spark, "benchmark"))
    benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes("text").alias("text")
    ).write.parquet(folder)
    search = partial(_search_shard, benchmark_folder=folder, window=window)
    return make_text_udf(spark, search, FINDINGS_SCHEMA, shard_bytes)(
        utf8_bytes("text")
    )


def _is_contaminated(n_hit: Column, n_words: Column, min_percent: float) -> Column:
    return (n_hit > 0) & (100 * n_hit >= min_percent * n_words)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a benchmark of ``item_id`` and ``text`` rows.

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. Matching ignores ASCII
    case and punctuation. Adds ``n_words``; ``n_hit``, the number of words covered by a match; ``items``, the matched
    item IDs as sorted strings; ``spans``, the merged matches as UTF-8 byte offsets; and ``contaminated``, true when
    at least one word and at least ``min_percent`` percent of all words are matched.

    Null or empty texts have no words and are not contaminated. Items with no words match nothing. Items with a null
    ID still match but are omitted from ``items``. Rows are evaluated independently. Existing columns are preserved
    unless an output column has the same name.
    """
    annotated = with_struct_fields(
        docs, _findings_column(benchmark, window, shard_bytes)
    )
    return annotated.withColumn(
        "contaminated", _is_contaminated(F.col("n_hit"), F.col("n_words"), min_percent)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    temp_col = unique_column_name(docs, "findings")
    df = docs.withColumn(temp_col, _findings_column(benchmark, window, shard_bytes))
    return df.where(
        ~_is_contaminated(df[temp_col]["n_hit"], df[temp_col]["n_words"], min_percent)
    ).drop(temp_col)


def remove_spans(df: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by :func:`find_contamination` from ``text``, leaving everything else unchanged."""
    content = F.col("text").cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length(content)))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substr(content, start + 1, end - start).cast("string"),
    )
    return df.withColumn(
        "text",
        F.when(F.size("spans") > 0, F.array_join(gaps, "")).otherwise(F.col("text")),
    )
