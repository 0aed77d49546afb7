"""Find similar vectors by sorted-neighbourhood search over random hyperplane hashes (Charikar, 2002).

Each pass hashes every vector to a key of 64 concatenated sign bits and sorts by that key. Similar vectors share long
prefixes, so they tend to sort close together; each is compared with a window of its successors. Windows follow the
global sort order across partition boundaries, and no task holds more than a few of them.

The passes shuffle quantized codes of one byte per component, which are enough to accept or reject most pairs with
certainty. A full vector is shuffled only to the windows where its code is inconclusive and the result could affect
connectivity, and is compared there in double precision.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import list_array
from wardlens.llm.components import EDGE_SCHEMA, find_component_roots, spanning_edges
from wardlens.llm.cosines import to_scaled_matrix, close_pairs
from wardlens.llm.execution import map_batches, map_groups, store
from wardlens.llm.vector_codes import Codes, quantize_vectors, possible_pairs
from wardlens.operators.ordering import with_rank
from wardlens.records import union_all
from wardlens.runtime import get_shuffle_partitions

KEY_BITS = 64
WINDOWS_PER_CHUNK = 8
PASSES_PER_JOB = 3
KEYS_SCHEMA = "node bigint, first_id bigint, length int, keys array<bigint>, code binary, slack float"
SCREENED_SCHEMA = (
    "node bigint, root bigint, chunk bigint, place bigint, doubtful boolean"
)


def required_passes(
    num_vectors: int, window: int, threshold: float, miss_rate: float
) -> int:
    """Estimate the passes needed to miss an isolated pair at the threshold with probability about ``miss_rate``.

    Assumes the other vectors are spread uniformly.
    """
    if num_vectors <= window + 1:
        return 1
    recall_per_pass = (1 - math.acos(threshold) / math.pi) ** math.log2(
        num_vectors / window
    )
    return max(1, math.ceil(math.log(miss_rate) / math.log1p(-recall_per_pass)))


def _compute_sort_keys(
    batches: Iterator[pa.RecordBatch], passes: int, seed: int
) -> Iterator[dict]:
    for input_batch in batches:
        dimensions = input_batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            batch = input_batch.filter(dimensions == dimension)
            matrix = to_scaled_matrix(batch["vector"])
            keys = np.empty((len(batch), passes), np.int64)
            for pass_index in range(passes):
                hyperplanes = np.random.default_rng([seed, pass_index]).standard_normal(
                    (dimension, KEY_BITS)
                )
                keys[:, pass_index] = np.packbits(
                    matrix @ hyperplanes > 0, axis=1
                ).view(">i8")[:, 0]
            yield {
                "node": batch["node"],
                "first_id": batch["first_id"],
                "length": np.full(len(batch), dimension),
                "keys": list_array(keys.ravel(), passes * np.arange(len(batch) + 1)),
                **quantize_vectors(matrix),
            }


def _compare_neighbours(
    rows: np.ndarray | Codes, num_rows: int, window: int, compare: Callable
) -> Iterator[tuple]:
    """Yield the matches ``compare`` finds between each non-overlap row of a chunk and its next ``window`` rows."""
    for start in range(0, min(num_rows, WINDOWS_PER_CHUNK * window), window):
        left, right, *flags = compare(
            rows[start : start + window], rows[start : start + 2 * window]
        )
        in_window = (left < right) & (right <= left + window)
        yield start + left[in_window], start + right[in_window], *(
            flag[in_window] for flag in flags
        )


def _screen_codes(
    batches: Iterator[pa.RecordBatch], window: int, threshold: float
) -> Iterator[dict]:
    """Yield a chunk's confirmed edges, one per node. Flag nodes as ``doubtful`` if they could merge components."""
    chunk = pa.concat_batches(list(batches)).sort_by("place")
    candidates = _compare_neighbours(
        Codes.of(chunk),
        len(chunk),
        window,
        partial(possible_pairs, threshold=threshold),
    )
    left, right, is_confirmed = map(np.concatenate, zip(*candidates))
    roots = find_component_roots(len(chunk), left[is_confirmed], right[is_confirmed])
    crosses_components = roots[left] != roots[right]
    needs_verification = np.zeros(len(chunk), bool)
    needs_verification[left[crosses_components]] = needs_verification[
        right[crosses_components]
    ] = True
    output_rows = np.flatnonzero(needs_verification | (roots != np.arange(len(chunk))))
    columns = {
        name: chunk[name].take(output_rows) for name in ("node", "chunk", "place")
    }
    yield {
        **columns,
        "root": chunk["node"].take(roots[output_rows]),
        "doubtful": needs_verification[output_rows],
    }


def _verify_vectors(
    batches: Iterator[pa.RecordBatch], window: int, threshold: float
) -> Iterator[dict]:
    chunk = pa.concat_batches(list(batches)).sort_by("place")
    matches = _compare_neighbours(
        to_scaled_matrix(chunk["vector"]),
        len(chunk),
        window,
        partial(close_pairs, threshold=threshold),
    )
    nodes = chunk["node"].to_numpy()
    return spanning_edges((nodes[left], nodes[right]) for left, right in matches)


def _codes_with_positions(vectors: DataFrame, passes: int, seed: int) -> DataFrame:
    """Return each node's code and its positions (``places``) in the concatenated sort orders of all passes.

    Only the keys are sorted; the codes are joined back afterwards.
    """
    compute_keys = partial(_compute_sort_keys, passes=passes, seed=seed)
    hashed = store(
        map_batches(
            vectors.select("node", "first_id", "vector"), compute_keys, KEYS_SCHEMA
        ),
        "sort-keys",
    )
    keyed = hashed.selectExpr(
        "node", "first_id", "length", "posexplode(keys) AS (pass, key)"
    )
    ranked = with_rank(keyed, ["pass", "length", "key", "first_id"])
    positions = ranked.groupBy("node").agg(
        F.expr("array_sort(collect_list(rank - 1)) AS places")
    )
    return store(
        hashed.select("node", "length", "code", "slack").join(positions, "node"),
        "placed-codes",
    )


def projection_edges(
    vectors: DataFrame, threshold: float, window: int, passes: int, seed: int
) -> DataFrame:
    """Return verified edges among distinct vectors with ``node`` and ``first_id``, pruned without losing connectivity.

    Codes are shuffled to chunks of the sort orders a few passes at a time to bound the shuffle size. Verification
    candidates are tracked as nodes rather than pairs, so even a dense cluster right at the threshold shuffles each
    vector only about once per pass.
    """

    def map_chunks(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        partitioned = df.repartition(
            get_shuffle_partitions(vectors.sparkSession), "chunk", "length"
        )
        return map_groups(
            partitioned,
            ["chunk", "length"],
            lambda batches: func(batches, window, threshold),
            schema,
        )

    codes = _codes_with_positions(vectors, passes, seed)
    chunk_size = WINDOWS_PER_CHUNK * window
    chunk_ids_expr = f"array_distinct(array(place div {chunk_size}, greatest(place - {window}, 0) div {chunk_size}))"
    job_results = []
    for start in range(0, passes, PASSES_PER_JOB):
        exploded = codes.selectExpr(
            "* EXCEPT (places)",
            f"explode(slice(places, {start + 1}, {PASSES_PER_JOB})) place",
        )
        chunked = exploded.selectExpr("*", f"explode({chunk_ids_expr}) AS chunk")
        job_results.append(
            store(map_chunks(chunked, _screen_codes, SCREENED_SCHEMA), "pass-links")
        )
    screened = union_all(job_results)
    candidates = store(
        screened.where("doubtful").select("node", "chunk", "place"), "doubts"
    )
    candidate_vectors = candidates.join(
        vectors.selectExpr("node", "vector", "size(vector) AS length"), "node"
    )
    return screened.select("node", "root").union(
        map_chunks(candidate_vectors, _verify_vectors, EDGE_SCHEMA)
    )
