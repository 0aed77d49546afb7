"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) with interleaved lanes (Giesen, 2014).

A block is a symbol matrix of shape (steps, lanes). Each lane has its own 64-bit state, and the lanes of a block share
one stream of 32-bit words. Blocks share only the frequency table, so coding is vectorised across blocks.
"""

import numpy as np

from wardlens.llm.arrays import sizes_to_offsets

SCALE_BITS = 20
STATE_LOWER_BOUND = 1 << 31


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale positive ``counts`` to frequencies that are each at least 1 and sum to ``2 ** SCALE_BITS``."""
    free_slots = (1 << SCALE_BITS) - len(counts)
    if free_slots < 0:
        raise ValueError(f"a frequency table holds at most {1 << SCALE_BITS} symbols")
    frequencies = 1 + counts * free_slots // counts.sum()
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


def encode_blocks(symbols: np.ndarray, frequencies: np.ndarray) -> list[bytes]:
    """Encode an array of shape (blocks, steps, lanes), serialising each block as its lane states and then its stream."""
    n_blocks, n_steps, n_lanes = symbols.shape
    freqs = frequencies.astype(np.uint64)
    cum_freqs = sizes_to_offsets(frequencies).astype(np.uint64)
    states = np.full((n_blocks, n_lanes), STATE_LOWER_BOUND, np.uint64)
    words = np.empty(symbols.shape, "<u4")
    emit_masks = np.empty(symbols.shape, bool)
    for step in reversed(range(n_steps)):
        symbol = symbols[:, step].astype(np.intp)
        freq = freqs[symbol]
        needs_renorm = states >= freq << (63 - SCALE_BITS)
        words[:, step], emit_masks[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            states >> (needs_renorm.view(np.uint8) << 5), freq
        )
        states = (quotient << SCALE_BITS) + remainder + cum_freqs[symbol]
    return [
        state.astype("<u8").tobytes() + word[mask].tobytes()
        for state, word, mask in zip(states, words, emit_masks)
    ]


def decode_blocks(
    blocks: list[bytes], frequencies: np.ndarray, n_steps: int, n_lanes: int
) -> tuple:
    """Decode any subset of blocks. Return the symbols and, per block, whether all lanes ended in the initial state."""
    freqs = frequencies.astype(np.uint64)
    cum_freqs = sizes_to_offsets(frequencies).astype(np.uint64)
    slot_to_symbol = np.repeat(
        np.arange(len(freqs), dtype=np.min_scalar_type(len(freqs))), frequencies
    )
    states = np.stack([np.frombuffer(block, "<u8", n_lanes) for block in blocks])
    stream = np.frombuffer(b"".join(blocks), "<u4")
    last_read_offset = (
        sizes_to_offsets([len(block) // 4 for block in blocks])[:-1, None]
        + 2 * n_lanes
        - 1
    )
    symbols = np.empty((len(blocks), n_steps, n_lanes), slot_to_symbol.dtype)
    for step in range(n_steps):
        slot = states & ((1 << SCALE_BITS) - 1)
        symbols[:, step] = symbol = slot_to_symbol[slot.view(np.int64)].astype(np.intp)
        states = freqs[symbol] * (states >> SCALE_BITS) + slot - cum_freqs[symbol]
        needs_renorm = states < STATE_LOWER_BOUND
        read_offsets = last_read_offset + np.cumsum(needs_renorm, axis=1)
        states = (states << (needs_renorm.view(np.uint8) << 5)) | (
            stream.take(read_offsets, mode="clip") * needs_renorm
        )
        last_read_offset = read_offsets[:, -1:]
    return symbols, (states == STATE_LOWER_BOUND).all(axis=1)
