"""Substring deduplication: use recompression anchors to find and remove passages that occur in an earlier document.

1. Texts are written as shards to the shared directory and are never shuffled.
2. Recompression assigns each window an anchor built from high-level symbols. Anchors are hash-partitioned into
   buckets, and duplicate anchors identify the candidate spans that may contain duplicate windows. Identical windows
   have identical anchors, so there are no false negatives.
3. Only windows in candidate spans are verified, by finding the smallest document id with the same window digest.
   On 100 TB, the probability of a collision between any two distinct windows is about one in 10 ** 10.
4. Each shard removes the words covered by its duplicate windows.

Each shard deduplicates its anchors and windows before the shuffle, which limits skew: a frequent passage adds at most
one entry per shard to a bucket.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wardlens.llm import arrays, parcels
from wardlens.llm.execution import (
    BATCH_BYTES,
    iter_rows,
    map_batches,
    map_groups,
    store,
    utf8_bytes,
)
from wardlens.llm.files import create_empty_dir, open_file, publish_file
from wardlens.llm.parcels import REQUEST_SCHEMA, make_entries
from wardlens.llm.recompression import compute_anchors
from wardlens.runtime import new_scratch_dir, get_shuffle_partitions

SHARDS_PER_BUCKET = 4
MAX_SPAN_WINDOWS = 255

# `place` is the index of a window's first word within its shard. 32 bits of each anchor hash (`name`) or window digest
# select the bucket, and only the remaining bits are shuffled.
ANCHOR_DTYPE = np.dtype([("name", "<u4"), ("place", "<u4"), ("windows", "u1")])
SPAN_DTYPE = np.dtype([("place", "<u4"), ("windows", "u1")])
WINDOW_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u4"), ("doc_id", "<i8"), ("place", "<u4")]
)
# The window at `place` is a duplicate if `like` equals `place` or points to another window marked that way.
MATCH_DTYPE = np.dtype([("place", "<u4"), ("like", "<u4")])

RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, text binary"


class _Shard:
    """Document ids and words loaded from one shard file."""

    def __init__(self, folder: str, shard_id: int) -> None:
        with open_file(f"{folder}/{shard_id}.arrow") as file:
            batch = pa.ipc.open_file(
                file, options=pa.ipc.IpcReadOptions(use_threads=False)
            ).get_batch(0)
        data, offsets = arrays.text_buffers(batch["text"])
        self.number = shard_id
        self.doc_ids = batch["doc_id"]
        self.words = arrays.find_words(data, offsets, ~arrays.is_whitespace(data))

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join each document's words selected by ``keep_mask`` with single spaces."""
        offsets = arrays.sizes_to_offsets(
            arrays.segment_sums(keep_mask, self.words.borders)
        )
        words_by_doc = arrays.list_array(self.words.values.filter(keep_mask), offsets)
        return pc.binary_join(words_by_doc, pa.scalar(b" ", pa.large_binary()))


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, shard_bytes: int
) -> Iterator[dict]:
    """Write shards with ids unique to the task attempt, so output from a failed attempt is never listed or read."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    first_shard_id = TaskContext.get().taskAttemptId() << 24
    for shard_id, batch in enumerate(
        arrays.rebatch(batches, "text", shard_bytes), first_shard_id
    ):
        with publish_file(f"{folder}/{shard_id}.arrow") as stream:
            with pa.ipc.new_file(stream, batch.schema, options=options) as writer:
                writer.write_batch(batch)
        yield {"shard": [shard_id]}


def _find_first_and_duplicate_rows(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct hash, and the indices of all rows whose hash occurs more than once."""
    order = np.argsort(hashes)
    is_run_start = np.append(arrays.run_start_mask(hashes[order]), True)
    return order[is_run_start[:-1]], order[~(is_run_start[:-1] & is_run_start[1:])]


def _build_spans(entries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return make_entries(SPAN_DTYPE, entries["place"][rows], entries["windows"][rows])


def _emit_anchors(
    shard: _Shard, window: int, anchor_words: int, buckets: int
) -> Iterator[dict]:
    """Emit one entry per span of consecutive windows with the same anchor."""
    offsets = shard.words.borders
    has_id = shard.doc_ids.is_valid().to_numpy(zero_copy_only=False)
    positions = arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0) * has_id
    )
    anchors = compute_anchors(
        arrays.hash_values(shard.words.values), positions, window, anchor_words
    )
    indices = np.arange(len(positions))
    run_starts = np.flatnonzero(
        arrays.run_start_mask(anchors, positions - indices, indices // MAX_SPAN_WINDOWS)
    )
    entries = make_entries(
        ANCHOR_DTYPE,
        anchors[run_starts],
        positions[run_starts],
        np.diff(run_starts, append=len(positions)),
    )
    distinct_rows, duplicate_rows = _find_first_and_duplicate_rows(anchors[run_starts])
    bucket_ids = (anchors[run_starts[distinct_rows]] >> 32) % buckets
    return parcels.emit_requests(
        shard.number,
        bucket_ids,
        entries.take(distinct_rows),
        _build_spans(entries, duplicate_rows),
    )


def _deduplicate_anchors(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct_rows, duplicate_rows = _find_first_and_duplicate_rows(
        np.ascontiguousarray(entries["name"])
    )
    return distinct_rows, duplicate_rows, _build_spans(entries, duplicate_rows)


def _find_first_occurrences(entries: np.ndarray) -> np.ndarray:
    """For each window, return the row index of an identical window with the smallest document id."""
    order = np.lexsort((entries["doc_id"], entries["low"], entries["high"]))
    is_run_start = arrays.run_start_mask(entries["high"][order], entries["low"][order])
    first_rows = np.empty_like(order)
    first_rows[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
    return first_rows


def _emit_windows(
    shard: _Shard, stretches: np.ndarray, window: int, buckets: int
) -> Iterator[dict]:
    """Emit one entry per distinct window in the candidate spans given by ``stretches``."""
    words = shard.words
    span_starts = stretches["place"].astype(np.int64)
    positions = np.flatnonzero(
        arrays.spans_to_mask(
            span_starts, span_starts + stretches["windows"], len(words.values)
        )
    )
    text = b" ".join(
        doc_text
        for doc_text in shard.joined(np.ones(len(words.values), bool)).to_pylist()
        if doc_text
    )
    offsets = arrays.sizes_to_offsets(words.ends - words.starts + 1)
    byte_ranges = zip(
        offsets[positions].tolist(), (offsets[positions + window] - 1).tolist()
    )
    digests = np.frombuffer(
        b"".join([xxh3_128_digest(text[start:end]) for start, end in byte_ranges]),
        "<u8",
    )
    doc_ids = shard.doc_ids.fill_null(0).to_numpy()[
        np.searchsorted(words.borders, positions, side="right") - 1
    ]
    entries = make_entries(
        WINDOW_DTYPE, digests[::2], digests[1::2], doc_ids, positions
    )
    first_rows = _find_first_occurrences(entries)
    is_first = first_rows == np.arange(len(entries))
    matches = make_entries(
        MATCH_DTYPE,
        positions,
        np.where(doc_ids[first_rows] < doc_ids, positions, positions[first_rows]),
    )
    return parcels.emit_requests(
        shard.number,
        (digests[1::2][is_first] >> 32) % buckets,
        entries[is_first],
        matches[~is_first],
    )


def _deduplicate_windows(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    is_duplicate = (
        entries["doc_id"][_find_first_occurrences(entries)] < entries["doc_id"]
    )
    positions = entries["place"][is_duplicate]
    return (
        np.flatnonzero(~is_duplicate),
        np.flatnonzero(is_duplicate),
        make_entries(MATCH_DTYPE, positions, positions),
    )


def _remove_duplicate_spans(
    shard: _Shard, rulings: np.ndarray, window: int
) -> Iterator[dict]:
    offsets = shard.words.borders
    is_duplicate = np.zeros(len(shard.words.values), bool)
    is_duplicate[rulings["place"][rulings["place"] == rulings["like"]]] = True
    positions = rulings["place"][is_duplicate[rulings["like"]]].astype(np.int64)
    remove_mask = arrays.spans_to_mask(positions, positions + window, len(is_duplicate))
    yield {
        "doc_id": shard.doc_ids,
        "n_words": np.diff(offsets),
        "n_removed": arrays.segment_sums(remove_mask, offsets),
        "spans": arrays.group_spans_by_segment(
            *arrays.mask_to_spans(remove_mask, offsets), offsets
        ),
        "text": shard.joined(~remove_mask),
    }


def _map_shards(
    responses: DataFrame, folder: str, dtype: np.dtype, func: Callable, schema: str
) -> DataFrame:
    """Group ``responses`` by shard and call ``func`` with each shard and its unpacked entries."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        batch = pa.concat_batches(list(batches))
        return func(
            _Shard(folder, batch["shard"][0].as_py()),
            parcels.unpack(batch["entries"], dtype)[0],
        )

    return map_groups(
        responses.repartition(get_shuffle_partitions(responses.sparkSession), "shard"),
        ["shard"],
        process_shard,
        schema,
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    anchor_words: int = 5,
    shard_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Return one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets, and the
    remaining ``text`` joined with single spaces. Words are split on ASCII whitespace and compared exactly. Windows are
    matched against the original input, so the first document containing a passage keeps all its occurrences of it.
    ``anchor_words`` affects how many windows are verified, but not the result.

    Null or empty text has no words and produces empty text. Rows with the same id are not deduplicated against each
    other. Rows with a null id are excluded from matching and keep all their words. Other columns are ignored.
    """
    if window < 1 or anchor_words < 1:
        raise ValueError("a window and an anchor need at least one word")
    spark = docs.sparkSession
    folder = create_empty_dir(spark, new_scratch_dir(spark, "text-shards"))
    texts = docs.select(F.col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    write_shards = partial(_write_shards, folder=folder, shard_bytes=shard_bytes)
    shards = store(map_batches(texts, write_shards, "shard bigint"), "shard-list")
    n_partitions = get_shuffle_partitions(spark)
    buckets = n_partitions * max(
        1, shards.count() // (n_partitions * SHARDS_PER_BUCKET)
    )

    def emit_shard_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in iter_rows(batches):
            yield from _emit_anchors(
                _Shard(folder, row["shard"]), window, min(anchor_words, window), buckets
            )

    anchor_requests = map_batches(
        shards.repartition(n_partitions), emit_shard_anchors, REQUEST_SCHEMA
    )
    candidate_spans = parcels.reduce_requests(
        anchor_requests, ANCHOR_DTYPE, _deduplicate_anchors
    )
    emit_windows = partial(_emit_windows, window=window, buckets=buckets)
    matches = parcels.reduce_requests(
        _map_shards(candidate_spans, folder, SPAN_DTYPE, emit_windows, REQUEST_SCHEMA),
        WINDOW_DTYPE,
        _deduplicate_windows,
    )
    result = _map_shards(
        matches,
        folder,
        MATCH_DTYPE,
        partial(_remove_duplicate_spans, window=window),
        RESULT_SCHEMA,
    )
    return result.withColumn("text", F.col("text").cast("string"))
