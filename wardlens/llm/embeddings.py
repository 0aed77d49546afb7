"""Groups of near-duplicate embeddings by cosine, and how many direct links each vector has."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import named_exprs
from wardlens.llm.components import connected_components
from wardlens.llm.cosines import (
    ROUNDING_MARGIN,
    cosine_threshold_mask,
    to_scaled_matrix,
)
from wardlens.llm.execution import map_groups, store
from wardlens.llm.projection_passes import required_passes, projection_edges
from wardlens.operators.joins import salted_join
from wardlens.runtime import get_shuffle_partitions

# NaN sorts above infinity, so it fails the first test too.
IS_VALID_VECTOR_SQL = "coalesce(forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0), false)"
VECTOR_DIGEST_SQL = (
    "named_struct('high', xxhash64(1, vector), 'low', xxhash64(2, vector))"
)
TILE_KEYS = ["root", "low", "high"]
# A member is sent once to each block of its group. From this many blocks on they grow instead, up to a bound.
BLOCKS_BEFORE_GROWTH = 16
MAX_BLOCK_GROWTH = 8
ROWS_PER_BATCH = 256


def _dot_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, term) -> total + term)"


def _divide_vector(vector: str, divisor: str) -> Column:
    return F.expr(
        f"zip_with({vector}, array_repeat({divisor}, size({vector})), (x, y) -> x / y)"
    )


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Mark as ``core`` the members within half the threshold's angle of their group's mean direction.

    By the triangle inequality any two of them are linked, so a huge tight group needs no comparisons at all.
    """
    scaled = members.withColumn(
        "unit",
        _divide_vector(
            "vector", "double(greatest(array_max(vector), -array_min(vector)))"
        ),
    )
    units = scaled.withColumn(
        "unit", _divide_vector("unit", f"sqrt({_dot_sql('unit', 'unit')})")
    )
    sums = (
        units.selectExpr("root", "posexplode(unit)")
        .groupBy("root", "pos")
        .agg(F.sum("col").alias("total"))
    )
    centres = sums.groupBy("root").agg(
        F.expr("array_sort(collect_list(struct(pos, total))).total AS centre")
    )
    half_angle = math.sqrt((1 + threshold) / 2) + ROUNDING_MARGIN
    core = f"{_dot_sql('unit', 'centre')} > {half_angle}D * sqrt({_dot_sql('centre', 'centre')}) AS core"
    return salted_join(units, store(centres, "group-centres"), ["root"]).selectExpr(
        *members.columns, core
    )


def _count_tile_edges(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[dict]:
    tile = pa.concat_batches(list(batches))
    rows = to_scaled_matrix(tile["vector"])
    block = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    links = np.zeros(len(tile), np.int64)
    others = rows[right]
    for first in range(0, len(left), ROWS_PER_BATCH):
        strip = left[first : first + ROWS_PER_BATCH]
        linked = cosine_threshold_mask(rows[strip], others, threshold)
        if tile["low"][0] == tile["high"][0]:
            linked &= strip[:, None] < right
        links[strip] += np.einsum("ij,j->i", linked, copies[right])
        links[right] += np.einsum("ij,i->j", linked, copies[strip])
    yield {"node": tile["node"], "links": links}


def _num_blocks(members: str, block: int) -> Column:
    size = f"least(greatest({members} div {BLOCKS_BEFORE_GROWTH}, {block}), {MAX_BLOCK_GROWTH * block})"
    return F.expr(f"ceil({members} / {size})")


def _compute_degrees(members: DataFrame, threshold: float, block: int) -> DataFrame:
    """The exact number of ``links`` of each ``node`` to other vectors of its group, also those beyond any window.

    Links within a core follow from its size. The other members meet the whole group in tiles of two blocks, which
    are spread over the tasks and give counts, not pairs.
    """
    marked = store(_with_core_flag(members, threshold), "group-cores")
    shapes = marked.groupBy("root").agg(
        _num_blocks("count_if(NOT core)", block).alias("outer_blocks"),
        _num_blocks("count_if(core)", block).alias("core_blocks"),
        F.expr("sum(copies) FILTER (WHERE core) AS core_copies"),
    )
    shaped = salted_join(marked, store(shapes, "group-shapes"), ["root"])
    own = "if(core, outer_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), outer_blocks)) AS block"
    partners = (
        "explode(sequence(0L, outer_blocks + if(core, 0, core_blocks) - 1)) AS partner"
    )
    tiles = shaped.where("outer_blocks > 0").selectExpr(
        "root", "node", "vector", "copies", own, partners
    )
    tiles = tiles.selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )
    tiles = tiles.repartition(get_shuffle_partitions(members.sparkSession), *TILE_KEYS)
    compared = map_groups(
        tiles,
        TILE_KEYS,
        partial(_count_tile_edges, threshold=threshold),
        "node bigint, links bigint",
    )
    implied = shaped.where("core").selectExpr("node", "core_copies - copies AS links")
    return compared.union(implied).groupBy("node").agg(F.sum("links").alias("links"))


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    window: int = 512,
    miss_rate: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """One row per row of ``vec_id`` and ``embedding``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of at least ``threshold``, and no pair below it ever does. Equal vectors merge first,
    by a 128-bit digest. Sorted passes with a ``window`` of neighbours then find the groups; their number grows with the
    table, to hold the ``miss_rate`` of a lone pair right at the threshold. Within a group, links are counted exactly.

    A vector that is null, empty or zero, or has a null or non-finite component, links with nothing, and neither do
    vectors of different lengths. Every row counts as a vector, so repeated rows link with each other. A null id never
    names a group and is not kept. Other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1 and window > 0):
        raise ValueError(
            "threshold and miss rate must lie between 0 and 1, and the window must be positive"
        )
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    rows = rows.withColumn(
        "digest", F.expr(f"IF({IS_VALID_VECTOR_SQL}, {VECTOR_DIGEST_SQL}, NULL)")
    )
    keyed = store(rows.drop("vector"), "vector-digests")
    merges = named_exprs(
        vector="first(vector)", first_id="min(vec_id)", copies="count(*)"
    )
    merged = rows.where("digest IS NOT NULL").groupBy("digest").agg(*merges)
    distinct = store(
        merged.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors"
    )

    passes = required_passes(distinct.count(), window, threshold, miss_rate)
    stars = connected_components(
        projection_edges(distinct, threshold, window, passes, seed)
    )
    roots = stars.union(stars.selectExpr("root AS node", "root").distinct())
    members = store(distinct.join(roots, "node"), "group-members")

    names = store(
        members.groupBy("root").agg(F.min("first_id").alias("name")), "group-names"
    )
    grouped = salted_join(members.select("node", "root"), names, ["root"])
    outcome = distinct.join(
        grouped.join(_compute_degrees(members, threshold, window), "node"),
        "node",
        "left",
    ).selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(name, first_id) AS component_id",
    )
    linked = salted_join(keyed, outcome, ["digest"]).select(
        "vec_id", "n_links", "component_id"
    )
    lone = keyed.where("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return linked.union(lone).withColumn(
        "kept", F.expr("coalesce(vec_id = component_id, false)")
    )
