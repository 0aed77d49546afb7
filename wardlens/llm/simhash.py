"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardlens.llm.components import with_component_root
from wardlens.llm.execution import store, make_text_udf, unique_column_name, utf8_bytes
from wardlens.llm.hamming_join import PopcountGrid, hamming_edges
from wardlens.llm.places import (
    NULL_ROW_ADDRESS,
    lookup_decision,
    has_unique_row_addresses,
    row_address,
)
from wardlens.operators.joins import salted_join

SHINGLE_SEED = 42
# At or above this many fingerprints, random collisions within cells cost more than overlapping grids do.
OVERLAP_FROM = 100_000_000
# Row v holds the eight bits of byte value v, least significant first.
BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
BYTE_PLACES = 256 * np.arange(8, dtype=np.uint16)


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed 64-bit integer.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Every occurrence of a shingle is counted. Text
    with fewer than ``shingle_words`` words forms a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + BYTE_PLACES).ravel(), minlength=8 * 256
    )
    majority_bits = 2 * (byte_counts.reshape(8, 256) @ BYTE_BITS) > len(hashes)
    return int.from_bytes(
        np.packbits(majority_bits, bitorder="little"), "little", signed=True
    )


def simhash_column(spark: SparkSession, text: Column, shingle_words: int) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_simhash(text_bytes, shingle_words)
                for text_bytes in texts.to_pylist()
            ],
            pa.int64(),
        )

    return make_text_udf(spark, hash_batch, "bigint")(text)


def _row_key(*extra_fields: Column) -> Column:
    """Build a composite key from the id, text hash and any ``extra_fields`` that sorts by id with nulls last."""
    doc_id = F.col("doc_id")
    text_hash = F.xxhash64("text")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
        *extra_fields,
    )


def _cluster_fingerprints(
    docs: DataFrame,
    row_key: Column,
    shingle_words: int,
    max_distance: int,
    segments: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``identity`` and ``fingerprint``, and each fingerprint's ``first`` row and component ``root``.

    Exact duplicates share a fingerprint and are combined before the first shuffle, so the join sees each one once.
    """
    fingerprint = simhash_column(docs.sparkSession, utf8_bytes("text"), shingle_words)
    rows = store(
        docs.select(row_key.alias("identity"), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    distinct_fingerprints = store(
        rows.groupBy("fingerprint").agg(F.min("identity").alias("first")),
        "distinct-fingerprints",
    )
    grid = PopcountGrid(
        max_distance,
        segments,
        overlapping=distinct_fingerprints.count() >= OVERLAP_FROM,
    )
    return rows, with_component_root(
        distinct_fingerprints, "fingerprint", hamming_edges(distinct_fingerprints, grid)
    )


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("first").alias("leader"))


def find_simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, segments: int = 32
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. ``segments`` affects the cost of the join but not its result.

    Null, empty and blank texts have fingerprint zero and are matched normally. Rows with the same id are each grouped
    by their own text. ``component_id`` is null only if all ids in the group are null. Other columns are ignored.
    """
    rows, components = _cluster_fingerprints(
        docs, _row_key(), shingle_words, max_distance, segments
    )
    components = store(components, "fingerprint-groups")
    labels = salted_join(
        components, _select_representatives(components), ["root"]
    ).select("fingerprint", "leader")
    return salted_join(rows, labels, ["fingerprint"]).selectExpr(
        "identity.doc_id AS doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int = 32,
    in_place: bool = False,
) -> DataFrame:
    """Keep exactly one row per :func:`find_simhash_groups` group, the one with the smallest id, with all its columns.

    The documents are shuffled once. For a Parquet table with only filters and projections applied, set ``in_place``
    to filter rows at the scan without shuffling any text. Other sources fall back to the shuffle.
    """
    address = row_address(docs) if in_place else F.expr(NULL_ROW_ADDRESS)
    rows, components = _cluster_fingerprints(
        docs, _row_key(address.alias("place")), shingle_words, max_distance, segments
    )
    representatives = _select_representatives(components)
    addresses = rows.select("identity.place")
    if in_place and has_unique_row_addresses(addresses):
        return docs.where(
            lookup_decision(
                address,
                addresses,
                representatives.selectExpr("leader.place", "1L AS decision"),
            ).isNotNull()
        )
    join_key = unique_column_name(docs, "identity")
    # A string key lets the deduplication and the join share a single shuffle of the documents.
    representative_keys = representatives.select(
        F.col("leader").dropFields("place").cast("string").alias(join_key)
    )
    deduplicated = docs.withColumn(join_key, _row_key().cast("string")).dropDuplicates(
        [join_key]
    )
    return deduplicated.join(representative_keys, join_key, "left_semi").drop(join_key)
