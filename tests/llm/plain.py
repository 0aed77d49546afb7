"""Naive reference implementations of the corpus operators, and small test datasets."""

import os
import random
import re
import struct
import zlib
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from functools import cache

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from wardlens.runtime import create_small_dataframe

NON_WHITESPACE_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

Docs = Sequence[tuple[int | None, str | None]]


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text from random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


# Synthetic rows: null and blank text, Unicode spaces, a duplicate row, a duplicate id, null ids and a very long text.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "Ünï cödé   ΣΑΣ, 漢字. é it's <|endoftext|> 😀\x00 end  "),
    (6, random_text(6, 40)),
    (6, random_text(6, 40)),
    (6, random_text(7, 40)),
    (None, random_text(8, 30)),
    (None, None),
    (-9, random_text(9, 60_000)),
]


def make_docs_df(
    spark: SparkSession, docs: Docs, conflicting_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a multi-partition documents DataFrame with a dummy column for each name in ``conflicting_cols``."""
    df = create_small_dataframe(spark, docs, "doc_id bigint, text string").repartition(
        3
    )
    return df.selectExpr("*", *(f"'junk' AS {name}" for name in conflicting_cols))


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(name: str, text: str | None) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def ids_crc(ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def find_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def simhash(text: str | None) -> int:
    words = NON_WHITESPACE_PATTERN.findall(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def simhash_rows(docs: Docs) -> list[tuple]:
    hashes = [simhash(text) for _, text in docs]
    indices = range(len(docs))
    groups = find_components(
        indices,
        (
            (a, b)
            for a in indices
            for b in range(a)
            if (hashes[a] ^ hashes[b]).bit_count() <= 4
        ),
    )
    return [
        (
            docs[i][0],
            f"{hashes[i]:016x}",
            min_id(docs[member][0] for member in groups[i]),
        )
        for i in indices
    ]


def remove_duplicate_substrings(docs: Docs, window: int) -> list[tuple]:
    """Return (doc id, word count, removed word count, deduplicated text) for each row."""
    tokenized = [
        (doc_id, NON_WHITESPACE_PATTERN.findall(text or "")) for doc_id, text in docs
    ]
    min_id_by_ngram = {}
    for doc_id, words in sorted(
        (row for row in tokenized if row[0] is not None), key=lambda row: row[0]
    ):
        for start in range(len(words) - window + 1):
            min_id_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    rows = []
    for doc_id, words in tokenized:
        removed = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and min_id_by_ngram[tuple(words[start : start + window])] < doc_id
            ):
                removed.update(range(start, start + window))
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        rows.append((doc_id, len(words), len(removed), deduped_text))
    return rows


def contamination_rows(docs: Docs, benchmark: Docs, window: int = 13) -> list[tuple]:
    """Return (doc id, word count, matched word count, matched item ids, contamination flag) for each row."""
    items_by_ngram = {}
    for item_id, text in benchmark:
        words = ALPHANUMERIC_PATTERN.findall(lower_ascii(text))
        for start in range(max(len(words) - window + 1, bool(words))):
            items_by_ngram.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    lengths = {len(ngram) for ngram in items_by_ngram}
    rows = []
    for doc_id, text in docs:
        words = ALPHANUMERIC_PATTERN.findall(lower_ascii(text))
        hit_positions = set()
        items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matches := items_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    items |= matches
        item_ids = tuple(sorted(map(str, items - {None})))
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                item_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return rows
