"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import (
    sizes_to_offsets,
    list_array,
    offsets_to_segment_ids,
    rebatch,
    struct_array,
)
from wardlens.llm.execution import (
    BATCH_BYTES,
    map_batches,
    ship_library,
    store,
    utf8_bytes,
    with_struct_fields,
)
from wardlens.llm.packing_plan import Placement, select_best_plan
from wardlens.llm.tokenizer import TokenizerFile
from wardlens.operators.ordering import with_rank
from wardlens.runtime import collect_bounded

CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def _chunk_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: TokenizerFile,
    capacity: int,
    end_id: int,
    keep_ids: bool,
) -> Iterator[dict]:
    for batch in rebatch(batches, "text", BATCH_BYTES):
        token_ids, doc_offsets = tokenizer.encode(batch["text"], end_id)
        first_chunk = sizes_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc_index = offsets_to_segment_ids(first_chunk)
        chunk_index = np.arange(len(doc_index)) - first_chunk[doc_index]
        chunk_offsets = np.append(
            doc_offsets[doc_index] + chunk_index * capacity, len(token_ids)
        )
        yield {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": chunk_index,
            "start": chunk_index * capacity,
            "length": np.diff(chunk_offsets),
            "ids_crc32": [
                zlib.crc32(token_ids[start:end])
                for start, end in pairwise(chunk_offsets.tolist())
            ],
            **(
                {"ids": list_array(token_ids.view(np.int32), chunk_offsets)}
                if keep_ids
                else {}
            ),
        }


def chunk_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int,
    end_id: int,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of ``capacity`` tokens; the last may be shorter."""
    chunk_fn = partial(
        _chunk_batches,
        tokenizer=tokenizer,
        capacity=capacity,
        end_id=end_id,
        keep_ids=keep_ids,
    )
    texts = docs.select(F.col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    return map_batches(
        texts, chunk_fn, CHUNK_SCHEMA + (", ids array<int>" if keep_ids else "")
    )


def _assign_placements(chunks: DataFrame, plan: list[Placement]) -> DataFrame:
    """Assign the k-th shortest chunk to the k-th slot of the plan. Ranking uses range partitioning, so even a length
    shared by a third of all chunks causes no skew."""
    _, first_sequence, sequences, copies, offset = (
        np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    )
    first_rank = sizes_to_offsets(sequences * copies) + 1

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def lookup_placement(ranks: pa.Array, lengths: pa.Array) -> pa.Array:
        entry = np.searchsorted(first_rank, ranks.to_numpy(), side="right") - 1
        sequence_index, copy_index = np.divmod(
            ranks.to_numpy() - first_rank[entry], copies[entry]
        )
        return struct_array(
            sequence_id=first_sequence[entry] + sequence_index,
            offset=offset[entry] + copy_index * lengths.to_numpy(),
        )

    ship_library(chunks.sparkSession)
    ranked = with_rank(chunks, ["length", "doc_id", "piece", "ids_crc32"])
    return with_struct_fields(ranked, lookup_placement("rank", "length")).drop(
        "rank", "ranked"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int,
    end_id: int,
    groups: int = 384,
    small_shares: Sequence[float] = (1 / 4, 1 / 3, 2 / 5),
    keep_ids: bool = False,
) -> DataFrame:
    """Pack documents into sequences and return one row per chunk.

    The output columns are ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    With ``keep_ids``, each chunk also includes its token ``ids``, as required by :func:`assemble_sequences`.

    Packing is planned globally from the histogram of chunk lengths, which has at most ``capacity`` rows; see
    :func:`select_best_plan` for ``groups`` and ``small_shares``. Sequences are numbered from 0 and filled contiguously.

    A null or empty text produces one chunk containing only ``end_id``. Every input row is packed: rows are not
    deduplicated and null ids pass through. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or groups < 1 or not small_shares:
        raise ValueError(
            "capacity and groups must be positive, and at least one small share is needed"
        )
    chunks = store(
        chunk_documents(docs, tokenizer, capacity, end_id, keep_ids), "pieces"
    )
    histogram = dict(
        collect_bounded(chunks.groupBy("length").count(), capacity, "piece lengths")
    )
    return _assign_placements(
        chunks, select_best_plan(histogram, capacity, groups, small_shares)
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate chunks with token ids into one row per sequence: concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
