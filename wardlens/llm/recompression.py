"""Locally consistent parsing of word sequences by recompression (Jez, 2015), used to compute window anchors.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the symbols into left
and right sets and replaces every adjacent left-right pair with a new symbol. A new symbol is identified by a hash of
its parts, and its side is a hash of that value and the round number. All tasks therefore assign the same hashes to the
same runs and pairs in every round, without sharing a dictionary.

The parse at a window's boundaries depends on the surrounding words. The window's *core* is what remains after each
step trims the boundary symbols that could merge with symbols outside it. The core depends only on the window's own
words, so identical windows have identical cores at every level, regardless of position.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from wardlens.llm.arrays import run_start_mask, mix64

# Anchors are context-independent, so text of any length can be parsed in overlapping chunks of bounded size.
WINDOW_BATCH_SIZE = 1 << 15


class Level(NamedTuple):
    """One parse level: symbol hashes (``names``) and their word offsets (``borders``). For each of the ``windows``
    that still has a core, the core is the symbol range from ``first`` (inclusive) to ``end`` (exclusive).
    """

    names: np.ndarray
    borders: np.ndarray
    windows: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def with_cores_of(self, min_words: int) -> "Level":
        """Drop the windows whose cores span fewer than ``min_words`` words."""
        indices = np.flatnonzero(
            self.borders[self.end] - self.borders[self.first] >= min_words
        )
        return self._replace(
            windows=self.windows[indices],
            first=self.first[indices],
            end=self.end[indices],
        )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * 0x9E3779B97F4A7C15 + right)


def compress_runs(level: Level) -> Level:
    """Merge each run into one symbol. Trim each core's first and last run, since either may extend past the window."""
    is_boundary = np.append(run_start_mask(level.names), True)
    boundaries = np.flatnonzero(is_boundary)
    run_ids = np.cumsum(is_boundary) - 1
    hashes = level.names[boundaries[:-1]]
    lengths = np.diff(boundaries)
    long_runs = np.flatnonzero(lengths > 1)
    hashes[long_runs] = _combine_hashes(
        hashes[long_runs], lengths[long_runs].astype(np.uint64)
    )
    return Level(
        hashes,
        level.borders[boundaries],
        level.windows,
        run_ids[level.first] + 1,
        run_ids[level.end - 1],
    )


def compress_pairs(level: Level, round_number: int) -> Level:
    """Merge each left-right pair into one symbol. Trim a leading right and a trailing left symbol from each core."""
    is_left = mix64(level.names + round_number).view(np.int64) < 0
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    is_boundary = np.ones(len(is_left) + 1, bool)
    is_boundary[pair_starts + 1] = False
    boundaries = np.flatnonzero(is_boundary)
    new_indices = np.cumsum(is_boundary) - 1
    hashes = level.names[boundaries[:-1]]
    hashes[new_indices[pair_starts]] = _combine_hashes(
        level.names[pair_starts], level.names[pair_starts + 1]
    )
    core_starts = level.first + ~is_left[level.first]
    core_ends = level.end - is_left[level.end - 1]
    return Level(
        hashes,
        level.borders[boundaries],
        level.windows,
        new_indices[core_starts],
        new_indices[core_ends],
    )


def levels(
    word_hashes: np.ndarray, starts: np.ndarray, window: int, min_core_words: int
) -> Iterator[Level]:
    """Yield the word level and then each round's result, while any core spans at least ``min_core_words`` words."""
    level = Level(
        word_hashes,
        np.arange(len(word_hashes) + 1),
        np.arange(len(starts)),
        starts,
        starts + window,
    )
    for round_number in count(1):
        if not len(level.windows):
            return
        yield level
        level = compress_runs(level).with_cores_of(min_core_words)
        level = compress_pairs(level, round_number).with_cores_of(min_core_words)


def _hash_phrases(level: Level, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start symbol, return the hash and exclusive end of the shortest phrase spanning ``min_words`` words."""
    hashes = level.names.copy()
    ends = np.arange(1, len(level.names) + 1)
    for length in range(1, min(min_words, len(hashes))):
        too_short = level.borders[length:-1] - level.borders[: -length - 1] < min_words
        hashes[:-length] = np.where(
            too_short,
            _combine_hashes(hashes[:-length], level.names[length:]),
            hashes[:-length],
        )
        ends[:-length] += too_short
    ends[level.borders[ends] - level.borders[:-1] < min_words] = len(hashes) + 1
    return hashes, ends


def _compute_anchor_batch(
    word_hashes: np.ndarray, starts: np.ndarray, window: int, anchor_words: int
) -> np.ndarray:
    anchors = np.empty(len(starts), np.uint64)
    is_pending = np.ones(len(starts), bool)
    for level in reversed(list(levels(word_hashes, starts, window, anchor_words))):
        pending_rows = np.flatnonzero(is_pending[level.windows])
        windows = level.windows[pending_rows]
        positions = level.first[pending_rows]
        core_ends = level.end[pending_rows]
        is_pending[windows] = False
        phrase_hashes, phrase_ends = _hash_phrases(level, anchor_words)
        phrase_ends = np.append(phrase_ends, len(phrase_hashes) + 1)
        anchors[windows] = phrase_hashes[positions]
        while len(windows):
            active_rows = np.flatnonzero(phrase_ends[positions + 1] <= core_ends)
            windows = windows[active_rows]
            positions = positions[active_rows] + 1
            core_ends = core_ends[active_rows]
            anchors[windows] = np.minimum(anchors[windows], phrase_hashes[positions])
    return anchors


def compute_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int, anchor_words: int
) -> np.ndarray:
    """Return an anchor hash for the ``window`` words at each of the ascending ``starts``. Equal windows hash equally.

    The anchor comes from the highest level at which the window's core still spans ``anchor_words`` words. It is the
    minimum hash among the shortest core phrases spanning that many words, so adjacent windows usually share an anchor.
    """
    anchors = np.empty(len(starts), np.uint64)
    for offset in range(0, len(starts), WINDOW_BATCH_SIZE):
        batch_starts = starts[offset : offset + WINDOW_BATCH_SIZE]
        chunk = word_hashes[batch_starts[0] : batch_starts[-1] + window]
        anchors[offset : offset + len(batch_starts)] = _compute_anchor_batch(
            chunk, batch_starts - batch_starts[0], window, anchor_words
        )
    return anchors
