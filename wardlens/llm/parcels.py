"""Shuffle large numbers of small fixed-width entries, packed into one binary payload per source and destination.

With one row per entry, the row overhead would be several times the entry size. Corpus shards send requests to hash
buckets, and each bucket responds to the shards whose entries it has resolved. Payloads are byte-transposed (the first
byte of every entry, then the second, and so on) so that shuffle compression can eliminate the high bytes of numbers.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    rebatch,
    run_start_mask,
    text_buffers,
)
from wardlens.llm.execution import map_groups
from wardlens.runtime import get_shuffle_partitions

REQUEST_SCHEMA = "bucket int, shard bigint, entries binary"
RESPONSE_SCHEMA = "shard bigint, entries binary"
REDUCE_BATCH_BYTES = 16 << 20

# Maps a bucket's entries to (rows to retain as state, rows that get a response, those responses).
BucketReducer = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def make_entries(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, dtype))


def _byte_positions(counts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each byte of an entry, yield its position for every entry in payloads of ``counts`` entries."""
    starts = np.repeat(sizes_to_offsets(counts)[:-1], counts)
    stride = np.repeat(counts, counts)
    positions = starts * (width - 1) + np.arange(len(starts))
    for _ in range(width):
        yield positions
        positions += stride


def unpack(payloads: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize ``payloads`` and return all entries along with the entry count of each payload."""
    data, offsets = text_buffers(payloads)
    counts = np.diff(offsets) // dtype.itemsize
    entry_bytes = np.stack(
        [data[positions] for positions in _byte_positions(counts, dtype.itemsize)],
        axis=1,
    )
    return entry_bytes.ravel().view(dtype), counts


def _serialize_entries(entries: np.ndarray, counts: np.ndarray) -> pa.Array:
    data = np.empty(entries.nbytes, np.uint8)
    entry_bytes = entries.view(np.uint8).reshape(-1, entries.itemsize)
    for positions, values in zip(
        _byte_positions(counts, entries.itemsize), entry_bytes.T
    ):
        data[positions] = values
    return binary_array(data, sizes_to_offsets(counts) * entries.itemsize)


def _pack_by_destination(
    destinations: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    sort_keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(sort_keys[order]))
    counts = np.diff(run_starts, append=len(order))
    return destinations[order[run_starts]].astype(np.int64), _serialize_entries(
        entries.take(order), counts
    )


def emit_requests(
    shard: int, buckets: np.ndarray, entries: np.ndarray, local_responses: np.ndarray
) -> Iterator[dict]:
    """Yield a shard's request rows. Responses resolved locally are routed back to it through a negative bucket id."""
    bucket_ids, payloads = _pack_by_destination(buckets, entries)
    yield {
        "bucket": bucket_ids,
        "shard": np.full(len(bucket_ids), shard),
        "entries": payloads,
    }
    loopback_bucket = ~(zlib.crc32(shard.to_bytes(8, "little")) >> 1)
    yield {
        "bucket": [loopback_bucket],
        "shard": [shard],
        "entries": _serialize_entries(
            local_responses, np.array([len(local_responses)])
        ),
    }


def reduce_requests(
    requests: DataFrame, dtype: np.dtype, reducer: BucketReducer
) -> DataFrame:
    """Reduce requests by bucket and return the responses. Every shard that emitted requests gets at least one row.

    Buckets are reduced incrementally, so memory scales with the distinct keys rather than the duplicates of a hot key.
    """

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        state = np.empty(0, dtype)
        shards = np.empty(0, np.int64)
        for batch in rebatch(batches, "entries", REDUCE_BATCH_BYTES):
            if batch["bucket"][0].as_py() < 0:
                yield {"shard": batch["shard"], "entries": batch["entries"]}
                continue
            entries, counts = unpack(batch["entries"], dtype)
            state = np.append(state, entries)
            shards = np.append(shards, np.repeat(batch["shard"].to_numpy(), counts))
            retained_rows, resolved_rows, responses = reducer(state)
            yield dict(
                zip(
                    ("shard", "entries"),
                    _pack_by_destination(shards[resolved_rows], responses),
                )
            )
            state = state.take(retained_rows)
            shards = shards[retained_rows]

    partitioned = requests.repartitionById(
        get_shuffle_partitions(requests.sparkSession), "bucket"
    )
    return map_groups(partitioned, ["bucket"], reduce_bucket, RESPONSE_SCHEMA)
