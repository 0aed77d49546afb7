"""An FM-index (Ferragina and Manzini, 2000) over a sequence of token IDs, with vectorized phrase search."""

import numpy as np

from wardlens.llm.arrays import run_start_mask


def _argsort(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """Argsort ``keys``, packing row indices into the low bits when they fit, since a plain sort is much faster."""
    row_bits = len(keys).bit_length()
    if key_bits + row_bits > 63:
        return np.argsort(keys)
    return np.sort((keys << row_bits) | np.arange(len(keys))) & ((1 << row_bits) - 1)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a zero sentinel and contain no other zeros.

    Each round sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    bits = max(len(text), int(text.max())).bit_length()
    order = np.arange(len(text))
    tied = np.arange(len(text))
    rank, prefix_len = text.astype(np.int64), 1
    while len(tied):
        starts = order[tied]
        keys = (rank[starts] << bits) | rank.take(starts + prefix_len, mode="clip")
        key_order = _argsort(keys, 2 * bits)
        order[tied] = starts = starts[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_len = 2 * prefix_len
    return order


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self.words)
        self.ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self.words[positions >> 6] >> (positions & 63).view(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree for symbol rank queries, with one bit vector per symbol bit.

    Each level's nodes are stored contiguously in the pointerless wavelet matrix layout (Claude and Navarro, 2012).
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self.levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self.levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self.leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self.leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, vector in enumerate(self.levels):
            bits = vector.at(positions)
            symbols |= bits.astype(np.int64) << level
            positions = self._follow(vector, bits, positions)
        return symbols, positions - self.leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, vector in enumerate(self.levels):
            positions = self._follow(vector, symbols & (1 << level), positions)
        return positions

    @staticmethod
    def _follow(
        vector: BitVector, bits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ones = vector.rank(positions)
        return np.where(bits, vector.zeros + ones, positions - ones)


class FMIndex:
    """An index of a sequence of positive integers, stored as its Burrows-Wheeler transform and a sampled suffix array.

    Every ``sample_every``-th text position is sampled. Neither the text nor the full suffix array is retained.
    """

    def __init__(self, text: np.ndarray, sample_every: int = 16) -> None:
        text = np.append(text, 0).astype(np.int32)
        starts = suffix_array(text)
        counts = np.bincount(text)
        self.size = len(text)
        self.first_rows = np.cumsum(counts) - counts
        self.transform = WaveletTree(text[starts - 1], len(counts))
        is_sampled = starts % sample_every == 0
        self.sampled = BitVector(is_sampled)
        self.samples = starts[is_sampled]

    def search(
        self, token_ids: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the match count for each phrase ``token_ids[end - length : end]``.

        Uses backward search, one token per step. Token IDs below 1 represent out-of-vocabulary words.
        """
        rows = np.tile(np.array([[0], [self.size]]), len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((lengths >= step) & (rows[0] < rows[1]))
            symbols = token_ids[ends[active] - step]
            in_vocab = (symbols > 0) & (symbols < len(self.first_rows))
            symbols = symbols * in_vocab
            rows[:, active] = in_vocab * (
                self.first_rows[symbols] + self.transform.rank(symbols, rows[:, active])
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping back to a sampled position."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.at(rows)
            starts[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self.transform.symbol_and_rank(rows[~is_sampled])
            rows = self.first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts
