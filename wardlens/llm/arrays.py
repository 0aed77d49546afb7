"""Vectorised text operations on flat arrays, so a task can process a batch without a per-word Python loop.

A ragged array is stored as flat values plus ``offsets``: segment ``i`` spans ``[offsets[i], offsets[i + 1])``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of ``texts``. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string. Each distinct value is hashed only once."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``target_bytes``, excluding each slice's last text. Texts are never split."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    boundaries = np.flatnonzero(run_start_mask(starts // target_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(texts)]))


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with approximately ``target_bytes`` of data in ``column``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max(1, target_bytes // 8)):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1][column].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | ((data - ord("A") < 26).view(np.uint8) << 5)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == 0x20) | (data - 0x09 < 5)


class Words(NamedTuple):
    """The words in a batch of texts, with batch-relative byte spans and per-text word offsets (``borders``)."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
    """Extract words as maximal runs of bytes selected by ``word_mask``, split at text boundaries."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Words(
        binary_array(data[word_mask], sizes_to_offsets(ends - starts)),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true within any ``[start, end)`` span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mask_to_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at segment boundaries."""
    is_boundary = np.append(run_start_mask(mask), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_true_run = mask[boundaries[:-1]]
    return boundaries[:-1][is_true_run], boundaries[1:][is_true_run]


def group_spans_by_segment(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group sorted spans into one list per segment, with positions relative to the segment start."""
    span_offsets = np.searchsorted(starts, offsets)
    segment_starts = offsets[offsets_to_segment_ids(span_offsets)]
    return list_array(
        struct_array(start=starts - segment_starts, end=ends - segment_starts),
        span_offsets,
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums
