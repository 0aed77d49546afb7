"""Write a corpus as entropy-coded token files sorted by document ID, with a manifest, and read them in parallel."""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.arrays import list_array, rebatch
from wardlens.llm.execution import (
    BATCH_BYTES,
    iter_rows,
    map_batches,
    store,
    utf8_bytes,
)
from wardlens.llm.files import qualify_path, create_empty_dir, open_file, publish_file
from wardlens.llm.token_format import TokenFile, write_token_file
from wardlens.llm.tokenizer import TokenizerFile
from wardlens.operators.ordering import with_running_counts
from wardlens.runtime import get_shuffle_partitions

MANIFEST_SCHEMA = "file string, n_docs bigint, n_tokens bigint, n_bytes bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch],
    tokenizer: TokenizerFile,
    end_id: int,
    file_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document IDs, token counts and token IDs per file, flushing once ``file_tokens`` tokens are buffered."""
    buffer = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, token_counts, ids = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_counts),
            np.concatenate(ids),
        )

    for batch in rebatch(batches, "text", min(BATCH_BYTES, file_tokens)):
        ids, offsets = tokenizer.encode(batch["text"], end_id)
        buffer.append(
            (
                batch["doc_id"],
                np.diff(offsets),
                ids.astype(np.min_scalar_type(ids.max())),
            )
        )
        if sum(len(tokens) for _, _, tokens in buffer) >= file_tokens:
            yield flush()
    if buffer:
        yield flush()


def write_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    folder: str,
    end_id: int,
    file_tokens: int = 1 << 24,
    block_tokens: int = 1 << 16,
) -> DataFrame:
    """Tokenize all texts, append ``end_id`` to each, and write them to a new folder in ascending ``doc_id`` order.

    Each task writes a range of document IDs to files of about ``file_tokens`` tokens; a document never spans files.
    The blocks of a file share one frequency table computed over all of its tokens. The manifest is written last and
    returned, with one row per ``file``: ``n_docs``, ``n_tokens``, ``n_bytes`` and ``start``, the file's token offset
    in the corpus. Task retries are idempotent.

    A null or empty text is encoded as just ``end_id``. Null IDs sort first. Rows with duplicate IDs are all written,
    ordered by text hash. Other columns are ignored, and empty input produces only an empty manifest.
    """
    folder = create_empty_dir(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file_index, (doc_ids, token_counts, ids) in enumerate(
            _iter_file_contents(batches, tokenizer, end_id, file_tokens)
        ):
            name = f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}.rans"
            with publish_file(f"{folder}/{name}") as stream:
                write_token_file(stream, doc_ids, token_counts, ids, block_tokens)
                size = stream.tell()
            yield {
                "file": [name],
                "n_docs": [len(doc_ids)],
                "n_tokens": [len(ids)],
                "n_bytes": [size],
            }

    texts = docs.select(
        F.col("doc_id").cast("long"), utf8_bytes("text").alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    sorted_df = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    files = with_running_counts(
        store(map_batches(sorted_df, write_partition, MANIFEST_SCHEMA), "files"),
        ["file"],
        ["n_tokens"],
    )
    manifest = files.selectExpr(
        "file", "n_docs", "n_tokens", "n_bytes", "running_n_tokens - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def _decode_splits(
    batches: Iterator[pa.RecordBatch], folder: str, split_tokens: int, keep_ids: bool
) -> Iterator[dict]:
    for split in iter_rows(batches):
        with open_file(f"{folder}/{split['file']}") as stream:
            file = TokenFile(stream, split["file"])
            start_doc, end_doc = np.searchsorted(
                file.borders[:-1],
                [split["first_token"], split["first_token"] + split_tokens],
            )
            if start_doc == end_doc:
                continue
            offsets = file.borders[start_doc : end_doc + 1]
            ids, relative_offsets = (
                file.read(int(offsets[0]), int(offsets[-1])),
                offsets - offsets[0],
            )
        yield {
            "doc_id": file.doc_ids[start_doc:end_doc],
            "start": split["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(relative_offsets.tolist())
            ],
            **(
                {"ids": list_array(ids.view(np.int32), relative_offsets)}
                if keep_ids
                else {}
            ),
        }


def read_tokens(
    spark: SparkSession, folder: str, keep_ids: bool = True, split_tokens: int = 1 << 22
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` per document, plus ``ids`` if ``keep_ids`` is set.

    Files are decoded in splits of ``split_tokens`` tokens. Each task fetches only the blocks for documents that start
    in its split. A checksum mismatch raises an error.
    """
    split_starts = F.expr(f"sequence(0L, n_tokens - 1, {split_tokens}L)")
    splits = read_manifest(spark, folder).select(
        "file", "start", F.explode(split_starts).alias("first_token")
    )
    decode = partial(
        _decode_splits,
        folder=qualify_path(spark, folder),
        split_tokens=split_tokens,
        keep_ids=keep_ids,
    )
    schema = DOCUMENT_SCHEMA + (", ids array<int>" if keep_ids else "")
    return map_batches(
        splits.repartition(get_shuffle_partitions(spark)), decode, schema
    )
