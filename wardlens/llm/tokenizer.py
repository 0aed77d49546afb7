"""Tokenization that exactly matches the underlying library, cached so each distinct word is encoded once per worker."""

import hashlib
import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from importlib.metadata import version as installed_version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardlens.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    slice_by_bytes,
    is_whitespace,
    list_array,
    text_buffers,
)

MAX_FILE_BYTES = 64 << 20
MEMO_BYTES = 64 << 20
LIBRARY_BATCH_BYTES = 64 << 10

# Pre-tokenizer regex used by lowercasing word-level BPE vocabularies.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Pre-tokenizers that always split where `_find_piece_boundaries` does, and steps that never look across those splits.
SPLITTING_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer shipped to executors. ``version`` hashes the file and the library's name and version."""

    library: str
    version: str
    content: bytes = field(repr=False, compare=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Load a tokenizers ``.json`` or sentencepiece ``.model`` file. ``folder`` defaults to ``TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(path.suffix)
        if library is None or path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} must be a .json or .model file of at most {MAX_FILE_BYTES} bytes"
            )
        content = path.read_bytes()
        digest = hashlib.sha256(
            f"{library} {installed_version(library)}\n".encode() + content
        )
        return cls(library, digest.hexdigest(), content)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and text offsets. The only special token added is ``end_id``, after each text."""
        ids, offsets = _get_encoder(self).encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _flatten_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    if stage["type"] == "Sequence":
        return [
            step
            for child in stage.get("normalizers", stage.get("pretokenizers"))
            for step in _flatten_steps(child)
        ]
    return [stage]


def _supports_piecewise_encoding(spec: dict) -> bool:
    """Return whether encoding a text piece by piece is guaranteed to give the same IDs as encoding it whole."""

    def matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in pattern.items())
            for pattern in patterns
        )

    pre_tokenizers = _flatten_steps(spec.get("pre_tokenizer"))
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], SPLITTING_PRE_TOKENIZERS)
        and all(
            matches_any(step, LOCAL_NORMALIZERS)
            for step in _flatten_steps(spec.get("normalizer")) + pre_tokenizers[1:]
        )
        and not spec["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
            or set(token["content"]) & set(" \t\n\v\f\r.,")
            for token in spec.get("added_tokens", [])
        )
    )


def _find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find split offsets: before whitespace after non-whitespace, and between a Latin letter and a period or comma."""
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    # The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
    maybe_unicode_space = np.logical_or.reduce(
        [prev2 == byte for byte in (0x80, 0x81, 0x9A, 0xA0, 0xC2)]
    )
    after_non_space = (prev > 0x20) & ((prev < 0x80) | ~maybe_unicode_space)
    after_letter = ((prev | 0x20) - ord("a") < 26) | (
        (prev2 == 0xC3) & (prev - 0x98 < 0x1F)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (after_non_space & is_whitespace(current)) | (
        after_letter & ((current == ord(".")) | (current == ord(",")))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class _Encoder:
    """A loaded tokenizer with a cache of token IDs per text piece, limited to ``MEMO_BYTES``."""

    def __init__(self, file: TokenizerFile) -> None:
        self.pieces = pa.array([], pa.large_binary())
        self.piece_ids = pa.array([], pa.list_(pa.uint32()))
        if file.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=file.content)
            self.piecewise = False
            self.library = lambda texts: processor.encode(texts, num_threads=1)
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.piecewise = _supports_piecewise_encoding(json.loads(file.content))
            tokenizer = Tokenizer.from_buffer(file.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.library = lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_buffers(texts)
        piece_offsets = (
            _find_piece_boundaries(data, offsets)
            if self.piecewise
            else np.unique(offsets)
        )
        dict_array = binary_array(data, piece_offsets).dictionary_encode()
        distinct_piece_ids = (
            self._recall(dict_array.dictionary)
            if self.piecewise
            else self._ask_library(dict_array.dictionary)
        )
        ids = distinct_piece_ids.take(dict_array.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(piece_offsets, offsets)
        ].astype(np.int64)

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        chunks = []
        for batch_slice in slice_by_bytes(texts, LIBRARY_BATCH_BYTES):
            ids = self.library(
                [
                    text.decode(errors="replace")
                    for text in texts[batch_slice].to_numpy(zero_copy_only=False)
                ]
            )
            chunks.append(
                list_array(
                    np.fromiter(chain.from_iterable(ids), np.uint32),
                    sizes_to_offsets([*map(len, ids)]),
                )
            )
        return pa.chunked_array(chunks, self.piece_ids.type).combine_chunks()

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Encode distinct pieces via the cache. Eviction keeps the older half, which holds the frequent words."""
        while self.pieces.nbytes + self.piece_ids.nbytes > MEMO_BYTES:
            half = len(self.pieces) // 2
            self.pieces, self.piece_ids = self.pieces[:half], self.piece_ids[:half]
        input_indices = pc.index_in(self.pieces, value_set=pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self.pieces) + np.arange(len(miss_indices))
        new_pieces = pieces.take(miss_indices)
        new_piece_ids = self._ask_library(new_pieces)
        self.pieces = pa.concat_arrays([self.pieces, new_pieces])
        self.piece_ids = pa.concat_arrays([self.piece_ids, new_piece_ids])
        return self.piece_ids.take(cache_indices)


@lru_cache(maxsize=1)
def _get_encoder(file: TokenizerFile) -> _Encoder:
    return _Encoder(file)
