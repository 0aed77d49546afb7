"""Bin packing on a histogram of lengths, using linear grouping (Fernandez de la Vega and Lueker, 1981).

Sequences with the same layout are processed together as an id range, so time and memory depend on the capacity rather
than on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Column generation stops within this relative tolerance of the optimal fractional packing, or after this many pivots
# per size. Every intermediate solution covers all chunks, so stopping early can only increase the sequence count.
TOLERANCE = 1e-4
PIVOTS_PER_SIZE = 20


class Placement(NamedTuple):
    """Each of ``sequences`` sequences from ``first_sequence`` holds ``copies`` chunks of ``length`` at ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    copies: int
    offset: int


class _SequenceRange(NamedTuple):
    """A range of sequences with the same remaining capacity (``room``)."""

    room: int
    first: int
    count: int


def _dequeue_chunks(queue: deque, limit: int) -> Iterator[tuple[int, int]]:
    """Remove up to ``limit`` chunks from the front of a queue of (length, count) runs."""
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        yield length, min(count, limit)
        limit -= min(count, limit)


def round_up_lengths(runs: list[tuple[int, int]], groups: int) -> dict[int, deque]:
    """Split runs sorted by descending length into groups of equal chunk count, keyed by each group's maximum length."""
    queue = deque(runs)
    group_size = -(-sum(count for _, count in runs) // groups)
    by_size = {}
    while queue:
        by_size.setdefault(queue[0][0], deque()).extend(
            _dequeue_chunks(queue, group_size)
        )
    return by_size


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack for one sequence and return the chunk count for each of the descending ``sizes``."""
    best_value = np.zeros(capacity + 1)
    non_dominated = prices > np.maximum.accumulate(np.append(prices[1:], 0)[::-1])[::-1]
    for size, price in zip(
        sizes[non_dominated].tolist(), prices[non_dominated].tolist()
    ):
        while size <= capacity:
            np.maximum(
                best_value[size:], best_value[:-size] + price, out=best_value[size:]
            )
            size, price = 2 * size, 2 * price
    counts, remaining = np.zeros(len(sizes)), capacity
    while best_value[remaining] > 0:
        best_index = np.where(
            sizes <= remaining,
            best_value[np.maximum(remaining - sizes, 0)] + prices,
            -1,
        ).argmax()
        counts[best_index] += 1
        remaining -= sizes[best_index]
    return counts


def optimise_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations of ``sizes`` that fit one sequence, with usage counts that do not exceed ``demand``.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). The fractional solution is rounded down,
    which leaves less than one sequence per size unassigned.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / (capacity // sizes))
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + TOLERANCE:
            break
        usage = np.maximum(inverse @ demand, 0)
        direction = inverse @ entering
        leaving = np.where(
            direction > 1e-7, usage / np.maximum(direction, 1e-7), np.inf
        ).argmin()
        basis[:, leaving], pivot_row = entering, inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving] = pivot_row
    configurations, unmet_demand = [], demand.copy()
    for column, usage in zip(basis.T.astype(np.int64), np.linalg.solve(basis, demand)):
        num_sequences = min(
            int(usage + 1e-6),
            int((unmet_demand[column > 0] // column[column > 0]).min()),
        )
        if num_sequences > 0:
            configurations.append((np.repeat(sizes, column).tolist(), num_sequences))
            unmet_demand -= num_sequences * column
    return configurations


class _PackingState:
    """The open sequences, sorted by remaining capacity, and the placements made so far."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.opened = 0
        self.stacks: list[_SequenceRange] = []
        self.placements: list[Placement] = []

    def substitute(self, slots: list[deque], num_sequences: int) -> None:
        """Open ``num_sequences`` sequences and fill each rounded slot with an actual chunk from that slot's group."""
        ranges = [self._open(num_sequences)]
        for group in slots:
            filled = []
            for free_space, first, count in ranges:
                for length, num_chunks in _dequeue_chunks(group, count):
                    filled.append(
                        self._place(
                            _SequenceRange(free_space, first, num_chunks), length, 1
                        )
                    )
                    first += num_chunks
            ranges = filled
        self.stacks = sorted(self.stacks + ranges)

    def best_fit(self, length: int, num_chunks: int) -> None:
        """Assign each chunk to the fullest sequence it fits in, opening a new sequence if there is none."""
        while num_chunks:
            best_index = bisect_left(self.stacks, (length,))
            if best_index == len(self.stacks):
                self.stacks.append(
                    self._open(-(-num_chunks // (self.capacity // length)))
                )
            free_space, first, count = self.stacks.pop(best_index)
            copies = min(free_space // length, num_chunks)
            used = min(count, num_chunks // copies)
            insort(
                self.stacks,
                self._place(_SequenceRange(free_space, first, used), length, copies),
            )
            if used < count:
                insort(
                    self.stacks, _SequenceRange(free_space, first + used, count - used)
                )
            num_chunks -= used * copies

    def _open(self, count: int) -> _SequenceRange:
        self.opened += count
        return _SequenceRange(self.capacity, self.opened - count, count)

    def _place(
        self, id_range: _SequenceRange, length: int, copies: int
    ) -> _SequenceRange:
        self.placements.append(
            Placement(
                length,
                id_range.first,
                id_range.count,
                copies,
                self.capacity - id_range.room,
            )
        )
        return id_range._replace(room=id_range.room - copies * length)


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Placement]:
    """Return placements for all chunks in the length ``histogram``, sorted by ascending length.

    Chunks longer than ``small_share`` of the capacity are rounded up within ``groups`` groups, packed using optimised
    configurations, and restored to their actual lengths. The remaining chunks are packed by best-fit decreasing.
    """
    runs = sorted(histogram.items(), reverse=True)
    by_size = round_up_lengths(
        [run for run in runs if small_share * capacity < run[0] < capacity], groups
    )
    packing = _PackingState(capacity)
    if by_size:
        demand = np.array(
            [sum(count for _, count in group) for group in by_size.values()]
        )
        for sizes, num_sequences in optimise_configurations(
            np.array(list(by_size)), demand, capacity
        ):
            packing.substitute([by_size[size] for size in sizes], num_sequences)
    ungrouped = [run for run in runs if not small_share * capacity < run[0] < capacity]
    for length, count in sorted(
        [*ungrouped, *(run for group in by_size.values() for run in group)],
        reverse=True,
    ):
        packing.best_fit(length, count)
    return sorted(packing.placements)


def select_best_plan(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int,
    small_shares: Sequence[float],
) -> list[Placement]:
    """Build a plan for each of ``small_shares`` and return the first with the fewest sequences.

    A low share lets the configurations combine more chunks. A high share rounds up fewer chunks, leaving fewer gaps
    that no small chunk can fill. The best trade-off depends on the length distribution.
    """
    plans = (plan_packing(histogram, capacity, groups, share) for share in small_shares)
    return min(
        plans,
        key=lambda plan: max(
            (entry.first_sequence + entry.sequences for entry in plan), default=0
        ),
    )
