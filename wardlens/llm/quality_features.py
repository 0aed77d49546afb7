"""Sparse document features: structural statistics, hashed words and hashed metadata."""

import numpy as np
import pyarrow as pa

from wardlens.llm import arrays
from wardlens.llm.factorisation import SparseRows

STATISTICS = (
    "length",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "beyond_ascii",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "repeated_lines",
)
# Each statistic is in [0, 1] and is linearly interpolated between its two nearest knots on a coarse and a fine grid.
KNOTS = (4, 17)
WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 10

WORD_FEATURE_OFFSET = len(STATISTICS) * sum(KNOTS)
METADATA_FEATURE_OFFSET = WORD_FEATURE_OFFSET + WORD_BUCKETS
NUM_FEATURES = METADATA_FEATURE_OFFSET + METADATA_BUCKETS

CooEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def _count_by_bucket(
    row_ids: np.ndarray, hashes: np.ndarray, buckets: int = 1 << 32
) -> CooEntries:
    """Count hashes per row and bucket. Return (row, bucket, count) arrays sorted by row and bucket."""
    keys = np.sort((row_ids << 32) | (hashes & (buckets - 1)).astype(np.int64))
    run_starts = np.flatnonzero(arrays.run_start_mask(keys))
    return (
        keys[run_starts] >> 32,
        keys[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
    )


def _duplicate_fraction(
    row_ids: np.ndarray, hashes: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the fraction of each row's hashes that duplicate an earlier hash in that row."""
    totals = np.bincount(row_ids, minlength=n_rows)
    return (
        totals - np.bincount(_count_by_bucket(row_ids, hashes)[0], minlength=n_rows)
    ) / np.maximum(totals, 1)


def _compute_statistics(
    data: np.ndarray, offsets: np.ndarray, words: arrays.Words, hashes: np.ndarray
) -> np.ndarray:
    """Return a matrix with one row per document and one column per entry in ``STATISTICS``."""
    n_docs = len(offsets) - 1
    row_ids = arrays.offsets_to_segment_ids(words.borders)
    n_words = np.diff(words.borders)
    n_bytes = np.diff(offsets)
    lines = arrays.find_words(data, offsets, data != ord("\n"))

    def sqrt_byte_fraction(mask: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
            / np.maximum(n_bytes, 1)
        )

    is_digit = data - ord("0") < 10
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_text_byte = (
        ((data | 0x20) - ord("a") < 26)
        | is_digit
        | is_period_or_comma
        | arrays.is_whitespace(data)
        | (data >= 0x80)
    )
    top_word_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(top_word_counts, *_count_by_bucket(row_ids, hashes)[::2])
    in_same_doc = row_ids[:-2] == row_ids[2:]
    trigrams = arrays.mix64(arrays.mix64(hashes[:-2] + 1) + hashes[1:-1]) + hashes[2:]
    values = {
        "length": np.log2(1 + n_words) / 16,
        "word_length": n_bytes / np.maximum(n_words, 1) / 20,
        "line_length": np.log2(1 + n_words / np.maximum(np.diff(lines.borders), 1))
        / 10,
        "capitals": sqrt_byte_fraction(data - ord("A") < 26),
        "digits": sqrt_byte_fraction(is_digit),
        "stops": sqrt_byte_fraction(is_period_or_comma),
        "symbols": sqrt_byte_fraction(~is_text_byte),
        "beyond_ascii": sqrt_byte_fraction(data >= 0x80),
        "repeated_words": _duplicate_fraction(row_ids, hashes, n_docs),
        "commonest_word": np.sqrt(top_word_counts / np.maximum(n_words, 1)),
        "repeated_trigrams": _duplicate_fraction(
            row_ids[2:][in_same_doc], trigrams[in_same_doc], n_docs
        ),
        "repeated_lines": _duplicate_fraction(
            arrays.offsets_to_segment_ids(lines.borders),
            arrays.hash_values(lines.values),
            n_docs,
        ),
    }
    return np.stack([values[name] for name in STATISTICS], axis=1).clip(0, 1)


def _knot_features(statistics: np.ndarray) -> list[CooEntries]:
    row_ids, statistic_ids = (grid.ravel() for grid in np.indices(statistics.shape))
    entries, offset = [], statistic_ids * sum(KNOTS)
    for n_knots in KNOTS:
        position = statistics.ravel() * (n_knots - 1)
        lower = np.minimum(position.astype(np.int64), n_knots - 2)
        entries += [
            (row_ids, offset + lower, lower + 1 - position),
            (row_ids, offset + lower + 1, position - lower),
        ]
        offset = offset + n_knots
    return entries


def _word_features(words: arrays.Words, hashes: np.ndarray) -> CooEntries:
    """Return the square roots of each document's relative hashed term frequencies, a vector with unit L2 norm."""
    row_ids, bucket_ids, counts = _count_by_bucket(
        arrays.offsets_to_segment_ids(words.borders), hashes, WORD_BUCKETS
    )
    return (
        row_ids,
        WORD_FEATURE_OFFSET + bucket_ids,
        np.sqrt(counts / np.diff(words.borders)[row_ids]),
    )


def _metadata_features(metadata: pa.Array) -> CooEntries:
    value_row_ids = arrays.offsets_to_segment_ids(
        arrays.sizes_to_offsets(metadata.value_lengths().to_numpy())
    )
    row_ids, bucket_ids, counts = _count_by_bucket(
        value_row_ids,
        arrays.hash_values(metadata.flatten().cast(pa.binary())),
        METADATA_BUCKETS,
    )
    return row_ids, METADATA_FEATURE_OFFSET + bucket_ids, counts


def featurise(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Extract up to ``NUM_FEATURES`` sparse features from each full text and its list of metadata strings."""
    data, offsets = arrays.text_buffers(texts)
    words = arrays.find_words(
        arrays.lower_ascii(data), offsets, ~arrays.is_whitespace(data)
    )
    hashes = arrays.hash_values(words.values)
    knot_entries = _knot_features(_compute_statistics(data, offsets, words, hashes))
    row_ids, features, values = map(
        np.concatenate,
        zip(*knot_entries, _word_features(words, hashes), _metadata_features(metadata)),
    )
    row_order = np.argsort(row_ids, kind="stable")
    offsets = arrays.sizes_to_offsets(np.bincount(row_ids, minlength=len(texts)))
    return SparseRows(
        features[row_order].astype(np.int32),
        values[row_order].astype(np.float32),
        offsets,
    )
