"""Cached token counting: each distinct text is tokenized once per tokenizer, within and across runs.

Only digests are shuffled. Each distinct cache miss is assigned to the first block of input rows (``stretch``) that
contains it, and is tokenized there during a second scan.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.arrays import rebatch
from wardlens.llm.execution import (
    BATCH_BYTES,
    map_batches,
    map_groups,
    store,
    utf8_bytes,
)
from wardlens.llm.files import create_empty_dir, open_file, publish_file
from wardlens.llm.tokenizer import TokenizerFile
from wardlens.operators.joins import salted_join
from wardlens.runtime import new_scratch_dir, create_small_dataframe
from wardlens.sinks.files import list_names

CACHE_SCHEMA = "digest binary, n_tokens bigint"
DIGEST_BYTES = 32
# Assigns an ID to each block of up to 65,536 consecutive rows within an input partition.
ROW_BLOCK_EXPR = "shiftright(monotonically_increasing_id(), 16)"


class TokenCountCache:
    """Token counts keyed by content digest, stored as a Parquet table partitioned by tokenizer version."""

    def __init__(
        self, spark: SparkSession, folder: str, tokenizer: TokenizerFile
    ) -> None:
        self.spark = spark
        self.path = f"{folder}/tokenizer_version={tokenizer.version}"

    def read(self) -> DataFrame:
        """Return the cached counts. Concurrent runs may have appended duplicate digests with identical counts."""
        if not list_names(self.spark, self.path):
            return create_small_dataframe(self.spark, [], CACHE_SCHEMA)
        return self.spark.read.schema(CACHE_SCHEMA).parquet(self.path)

    def append(self, counts_df: DataFrame) -> None:
        counts_df.write.mode("append").parquet(self.path)


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile
) -> Iterator[dict]:
    for batch in rebatch(batches, "content", BATCH_BYTES):
        yield {
            "digest": batch["digest"],
            "n_tokens": np.diff(tokenizer.encode(batch["content"])[1]),
        }


def _write_assignment(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[dict]:
    misses = pa.concat_batches(list(batches))
    with publish_file(f"{folder}/{misses['stretch'][0].as_py()}") as stream:
        stream.write(b"".join(misses["digest"].to_pylist()))
    yield {"stretch": misses["stretch"][:1]}


def _read_assignment(folder: str, stretch: int) -> set[bytes]:
    try:
        with open_file(f"{folder}/{stretch}") as file:
            digests = file.read()
    except FileNotFoundError:
        return set()
    return {
        digests[start : start + DIGEST_BYTES]
        for start in range(0, len(digests), DIGEST_BYTES)
    }


def _filter_assigned_rows(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Within each row block, keep the first row for each digest assigned to that block."""
    get_pending_digests = lru_cache(maxsize=1)(partial(_read_assignment, folder))
    for batch in batches:
        mask = np.zeros(len(batch), bool)
        for i, (block_id, digest) in enumerate(
            zip(batch["stretch"].to_pylist(), batch["digest"].to_pylist())
        ):
            mask[i] = digest in get_pending_digests(block_id)
            get_pending_digests(block_id).discard(digest)
        yield batch.filter(mask)


def _count_in_place(
    texts: DataFrame, misses: DataFrame, tokenizer: TokenizerFile
) -> DataFrame:
    """Rescan ``texts`` and count tokens for the cache misses found in their assigned row block (``stretch``)."""
    folder = create_empty_dir(
        texts.sparkSession, new_scratch_dir(texts.sparkSession, "assignments")
    )
    store(
        map_groups(
            misses,
            ["stretch"],
            partial(_write_assignment, folder=folder),
            "stretch bigint",
        ),
        "stretches",
    )

    def count_assigned_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return _count_batch_tokens(
            _filter_assigned_rows(rebatch(batches, "content", BATCH_BYTES), folder),
            tokenizer,
        )

    return map_batches(
        texts.select("stretch", "digest", "content"),
        count_assigned_tokens,
        CACHE_SCHEMA,
    )


def _count_by_join(
    texts: DataFrame, misses: DataFrame, tokenizer: TokenizerFile
) -> DataFrame:
    """Count tokens for all cache misses by joining on digest. Texts are deduplicated map-side before the shuffle."""
    uncached_df = (
        texts.groupBy("digest")
        .agg(F.first("content").alias("content"))
        .join(misses, "digest", "left_semi")
    )
    return map_batches(
        uncached_df, partial(_count_batch_tokens, tokenizer=tokenizer), CACHE_SCHEMA
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and a ``cached`` flag for each input row.

    Each text is normalized and its SHA-256 is looked up in the cache for this tokenizer version. Only distinct cache
    misses are tokenized, in full, and appended to the cache. By default, normalization only replaces null with an
    empty string (zero tokens), because any other change could alter the count. If ``normalize`` is given, its output
    is counted instead. Null and duplicate IDs pass through unchanged, and other columns are ignored.
    """
    spark = docs.sparkSession
    cache = TokenCountCache(spark, cache_dir, tokenizer)
    content = normalize(utf8_bytes("text").cast("string")).cast("binary")
    texts = docs.select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        content.alias("content"),
    )
    texts = texts.withColumns(
        {
            "digest": F.unhex(F.sha2("content", 8 * DIGEST_BYTES)),
            "stretch": F.expr(ROW_BLOCK_EXPR),
        }
    )
    doc_digests = store(texts.drop("content"), "digests")

    distinct_digests = doc_digests.groupBy("digest").agg(
        F.min("stretch").alias("stretch")
    )
    misses = store(distinct_digests.join(cache.read(), "digest", "left_anti"), "misses")
    if not misses.isEmpty():
        cache.append(_count_in_place(texts, misses, tokenizer))
        # Row order can change between scans (e.g. after a shuffle), moving rows out of their assigned block.
        remaining_misses = store(
            misses.select("digest").join(cache.read(), "digest", "left_anti"),
            "moved-misses",
        )
        if not remaining_misses.isEmpty():
            cache.append(_count_by_join(texts, remaining_misses, tokenizer))

    counts_df = cache.read().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    counts_df = counts_df.join(
        misses.selectExpr("digest", "true AS missed"), "digest", "left"
    )
    joined_df = salted_join(doc_digests, counts_df, ["digest"])
    return joined_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", "missed IS NULL AS cached"
    )
