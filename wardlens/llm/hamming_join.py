"""Similarity self-join of 64-bit fingerprints by Hamming distance, using a grid index over segment popcounts.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a bit changes one
coordinate by one, so the Manhattan distance between points is a lower bound on their fingerprints' Hamming distance.

A single grid over all axes would have too many neighbouring cells to probe. The axes are therefore split across a few
grids, each with a small radius, so that a pair exceeding the radius on every grid also exceeds the overall radius.
On each grid, a point is assigned to its own unit cell. Radius 1 also replicates it one step up each axis, and radius 2
one step down as well. Any two points within a grid's radius then share a cell, so there are no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import run_start_mask, mix64
from wardlens.llm.components import EDGE_SCHEMA, spanning_edges
from wardlens.llm.execution import map_batches, store
from wardlens.runtime import get_shuffle_partitions

# Points sampled per block to estimate cell sizes. The estimates affect only load balancing.
SAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class PopcountGrid:
    """A popcount embedding with ``segments`` axes, and the grids used to find candidate pairs within ``radius``.

    For a radius of up to 4, ``overlapping`` grids each use two thirds of the axes. They find the same matches. Each
    point is replicated to more than twice as many cells, but random collisions are about 60 times less frequent.
    """

    radius: int
    segments: int = 32
    overlapping: bool = False

    def __post_init__(self) -> None:
        if self.segments not in (2, 4, 8, 16, 32) or not 0 <= self.radius < 64:
            raise ValueError(
                "segments must be 2, 4, 8, 16 or 32, and the radius from 0 to 63"
            )

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Encode each segment's popcount in unary within that segment, so that the Manhattan distance between
        two points equals the Hamming distance between their encodings."""
        width = 64 // self.segments
        points = np.zeros_like(fingerprints)
        for shift in range(0, 64, width):
            popcount = np.bitwise_count((fingerprints >> shift) & ((1 << width) - 1))
            points |= ((np.uint64(1) << popcount) - 1) << shift
        return points

    def grids(self) -> list[tuple[Sequence[int], int]]:
        """Return the axes and radius of each grid."""
        if self.overlapping and self.radius <= 4:
            # One of the three axis groups accounts for at least a third of the distance, and one grid excludes it.
            grid_axes = (
                [axis for axis in range(self.segments) if axis % 3 != excluded]
                for excluded in range(3)
            )
            return [(axes, 2 * self.radius // 3) for axes in grid_axes]
        # Pigeonhole principle: (grid radius + 1), summed over all grids, equals the overall radius + 1.
        radii = [
            len(chunk) - 1
            for chunk in np.array_split(range(self.radius + 1), self.radius // 3 + 1)
        ]
        # Grids with a larger radius produce more false positives, so they get more axes to compensate.
        offsets = np.cumsum([0, *(radius + 3 for radius in radii)])
        offsets = np.rint(offsets * self.segments / offsets[-1]).astype(int).tolist()
        return [
            (range(start, end), radius)
            for start, end, radius in zip(offsets, offsets[1:], radii)
        ]

    def cells(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield cell assignments as parallel arrays of point indices and cell IDs."""
        width = 64 // self.segments
        segment_mask = (1 << width) - 1
        for grid_id, (axes, radius) in enumerate(self.grids()):
            base_cell = points & sum(segment_mask << (axis * width) for axis in axes)
            yield np.arange(len(points)), mix64(base_cell) + grid_id
            for shift in (axis * width for axis in axes):
                coordinate = (base_cell >> shift) & segment_mask
                for neighbour in [
                    ((coordinate << 1) | 1) & segment_mask,
                    coordinate >> 1,
                ][:radius]:
                    rows = np.flatnonzero(neighbour != coordinate)
                    yield rows, mix64(
                        (base_cell ^ ((coordinate ^ neighbour) << shift))[rows]
                    ) + grid_id


def _assign_cells(fingerprints: DataFrame, grid: PopcountGrid) -> DataFrame:
    def explode_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            rows, cells = map(
                np.concatenate, zip(*grid.cells(grid.embed(values.view(np.uint64))))
            )
            yield {"cell": cells.view(np.int64), "fingerprint": values[rows]}

    return map_batches(fingerprints, explode_cells, "cell bigint, fingerprint bigint")


def _assign_tiles(fingerprints: DataFrame, grid: PopcountGrid, block: int) -> DataFrame:
    """Assign points to bounded-size tiles covering all pairs in a cell: one per cell, or per block pair if skewed."""
    sample_every = max(1, block // SAMPLES_PER_BLOCK)
    sample = _assign_cells(
        fingerprints.where(f"pmod(xxhash64(fingerprint, 1), {sample_every}) = 0"), grid
    )
    block_counts = sample.groupBy("cell").agg(
        F.expr(f"ceil(count(*) * {sample_every} / {block}) AS blocks")
    )
    skewed_cells = store(block_counts.where("blocks > 1"), "crowded-cells")
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    return (
        _assign_cells(repartitioned, grid)
        .join(skewed_cells, "cell", "left")
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), blocks) AS own",
            "explode(sequence(0L, blocks - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(cell, least(own, other), greatest(own, other)) AS tile",
            "fingerprint",
        )
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch rows so that no tile spans two batches. The input must be sorted by tile."""
    tiles = values = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.append(tiles, batch["tile"].to_numpy())
        values = np.append(values, batch["fingerprint"].to_numpy())
        last_tile_start = np.flatnonzero(run_start_mask(tiles)).max(initial=0)
        yield tiles[:last_tile_start], values[:last_tile_start]
        tiles = tiles[last_tile_start:]
        values = values[last_tile_start:]
    yield tiles, values


def _verified_pairs(
    batches: Iterator[pa.RecordBatch], grid: PopcountGrid
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs in each tile that pass the Manhattan bound over all axes and then the exact Hamming check."""
    for tiles, values in _rebatch_by_tile(batches):
        starts = np.flatnonzero(run_start_mask(tiles))
        sizes = np.diff(starts, append=len(tiles))
        remaining_in_tile = np.repeat(starts + sizes, sizes) - np.arange(len(tiles)) - 1
        bits = values.view(np.uint64)
        points = grid.embed(bits)
        rows = np.arange(len(tiles))
        for offset in range(1, sizes.max(initial=0)):
            rows = rows[remaining_in_tile[rows] >= offset]
            candidates = rows[
                np.bitwise_count(points[rows] ^ points[rows + offset]) <= grid.radius
            ]
            matches = candidates[
                np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
                <= grid.radius
            ]
            if len(matches):
                yield values[matches], values[matches + offset]


def hamming_edges(
    fingerprints: DataFrame, grid: PopcountGrid, block: int = 1024
) -> DataFrame:
    """Return edges with the same connected components as all distinct ``fingerprint`` pairs within ``grid.radius``.

    Cells with more than about ``block`` points are split into blocks, and the block pairs are distributed across
    tasks. Each task emits a spanning forest of its verified pairs rather than every pair.
    """
    tiles = (
        _assign_tiles(fingerprints.select("fingerprint"), grid, block)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    find_pairs = partial(_verified_pairs, grid=grid)
    return map_batches(
        tiles, lambda batches: spanning_edges(find_pairs(batches)), EDGE_SCHEMA
    )
