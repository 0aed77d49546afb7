"""Binary format of a compressed token file. All numbers are little-endian.

    header   magic bytes; symbol, document and block counts; steps and lanes per block
    index    frequency table (token IDs, frequencies), documents (IDs, null flags, token counts), and one checkpoint
             per block (size in bytes, CRC-32 of its token IDs); followed by a CRC-32 of the header and index
    blocks   per-lane coder states and the encoded stream of each block

The index allows any block to be fetched, decoded and validated independently.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from wardlens.llm import rans
from wardlens.llm.arrays import sizes_to_offsets

MAGIC = b"WLRANS01"
HEADER = struct.Struct("<8s5I")
LANES = 64
BLOCK_BATCH_SIZE = 64


def _build_index_dtype(n_symbols: int, n_docs: int, n_blocks: int) -> np.dtype:
    return np.dtype(
        [
            ("token_ids", "<u4", (n_symbols,)),
            ("frequencies", "<u4", (n_symbols,)),
            ("doc_ids", "<i8", (n_docs,)),
            ("null_ids", "?", (n_docs,)),
            ("doc_tokens", "<i8", (n_docs,)),
            ("block_bytes", "<u4", (n_blocks,)),
            ("block_crcs", "<u4", (n_blocks,)),
        ]
    )


def write_token_file(
    stream: pa.NativeFile,
    doc_ids: pa.Array,
    token_counts: np.ndarray,
    ids: np.ndarray,
    block_tokens: int,
) -> None:
    """Write documents with lengths ``token_counts`` in equal-sized blocks of up to about ``block_tokens`` tokens."""
    steps = -(-len(ids) // (LANES * -(-len(ids) // block_tokens)))
    block_size = steps * LANES
    batches = [
        ids[start : start + BLOCK_BATCH_SIZE * block_size]
        for start in range(0, len(ids), BLOCK_BATCH_SIZE * block_size)
    ]
    vocab_size = int(ids.max()) + 1
    frequencies = sum(np.bincount(batch, minlength=vocab_size) for batch in batches)
    used_ids = np.flatnonzero(frequencies)
    frequencies[used_ids] = rans.normalize_frequencies(frequencies[used_ids])

    blocks, crcs = [], []
    for batch in batches:
        padded = np.pad(
            batch, (0, -len(batch) % block_size), constant_values=frequencies.argmax()
        ).reshape(-1, steps, LANES)
        blocks += rans.encode_blocks(padded, frequencies)
        crcs += [zlib.crc32(block.astype("<u4")) for block in padded]

    doc_fields = (
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        token_counts,
    )
    index_dtype = _build_index_dtype(len(used_ids), len(doc_ids), len(blocks))
    index = np.array(
        (used_ids, frequencies[used_ids], *doc_fields, [*map(len, blocks)], crcs),
        index_dtype,
    )
    metadata = (
        HEADER.pack(MAGIC, len(used_ids), len(doc_ids), len(blocks), steps, LANES)
        + index.tobytes()
    )
    stream.writelines([metadata, zlib.crc32(metadata).to_bytes(4, "little"), *blocks])


class TokenFile:
    """Random-access reader for a token file. ``borders`` holds the token offsets of the documents in ``doc_ids``."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self.file, self.name = file, name
        header = file.read_at(HEADER.size, 0)
        self._require(
            len(header) == HEADER.size and header.startswith(MAGIC),
            "it has no token file header",
        )
        _, *counts, self.steps, self.lanes = HEADER.unpack(header)
        index_dtype = _build_index_dtype(*counts)
        raw_index = file.read_at(index_dtype.itemsize + 4, HEADER.size)
        checksum = int.from_bytes(raw_index[-4:], "little")
        self._require(
            zlib.crc32(header + raw_index[:-4]) == checksum,
            "its index fails its checksum",
        )
        self.index = np.frombuffer(raw_index, index_dtype, 1)[0]
        self.checkpoints = (
            HEADER.size + len(raw_index) + sizes_to_offsets(self.index["block_bytes"])
        )
        self._require(
            self.checkpoints[-1] == file.size(), "its size is not the one in its index"
        )
        self.doc_ids = pa.array(
            self.index["doc_ids"].copy(), mask=self.index["null_ids"]
        )
        self.borders = sizes_to_offsets(self.index["doc_tokens"])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, end)``, reading only the blocks that contain them."""
        block_size = self.steps * self.lanes
        start_block = start // block_size
        end_block = -(-end // block_size)
        offsets = self.checkpoints[start_block : end_block + 1].tolist()
        data = self.file.read_at(offsets[-1] - offsets[0], offsets[0])
        blocks = [
            data[start_byte - offsets[0] : end_byte - offsets[0]]
            for start_byte, end_byte in zip(offsets, offsets[1:])
        ]
        symbols, decoded_ok = rans.decode_blocks(
            blocks, self.index["frequencies"], self.steps, self.lanes
        )
        ids = self.index["token_ids"][symbols]
        is_valid = decoded_ok & (
            self.index["block_crcs"][start_block:end_block]
            == [zlib.crc32(block) for block in ids]
        )
        self._require(
            is_valid.all(),
            f"block {start_block + is_valid.argmin()} fails its checksum",
        )
        return ids.ravel()[
            start - start_block * block_size : end - start_block * block_size
        ]

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise ValueError(f"{self.name} is damaged: {message}")
