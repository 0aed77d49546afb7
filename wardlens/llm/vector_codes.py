"""Int8 scalar quantization of vectors, with a guaranteed bound on the quantization error.

A code's ``slack`` is its angular error relative to the original vector. By the spherical triangle inequality, the
angle between two vectors differs from the angle between their codes by at most the sum of their slacks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardlens.llm.arrays import binary_array, text_buffers

MAX_QUANTIZED_VALUE = 127


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def quantize_vectors(rows: np.ndarray) -> dict:
    """Return the int8 ``code`` and angular error (``slack``) of each row. Rows must be non-zero."""
    quantized = np.rint(
        rows * (MAX_QUANTIZED_VALUE / np.abs(rows).max(axis=1, keepdims=True))
    )
    chord_lengths = np.linalg.norm(
        _l2_normalize(rows) - _l2_normalize(quantized), axis=1
    )
    codes = binary_array(
        quantized.astype(np.int8).ravel(), rows.shape[1] * np.arange(len(rows) + 1)
    )
    return {
        "code": codes,
        "slack": (2 * np.arcsin(chord_lengths / 2)).astype(np.float32),
    }


@dataclass(frozen=True)
class Codes:
    """Unit vectors and angular errors for a batch of quantized vectors of the same dimension."""

    units: np.ndarray
    slack: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Codes":
        quantized = text_buffers(batch["code"])[0].view(np.int8).reshape(len(batch), -1)
        return cls(
            _l2_normalize(quantized).astype(np.float32),
            batch["slack"].to_numpy().astype(np.float64),
        )

    def __getitem__(self, rows: slice) -> "Codes":
        return Codes(self.units[rows], self.slack[rows])


def possible_pairs(
    left: Codes, right: Codes, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices of all pairs whose cosine similarity may reach ``threshold``, and a mask of guaranteed matches."""
    threshold_angle = math.acos(threshold)
    # Twice the worst-case float32 rounding error in a dot product of unit vectors.
    tolerance = (left.units.shape[1] + 4) * float(np.finfo(np.float32).eps)
    max_angle = min(math.pi, threshold_angle + left.slack.max() + right.slack.max())
    cosines = left.units @ right.units.T
    left_indices, right_indices = np.divmod(
        np.flatnonzero(cosines >= math.cos(max_angle) - tolerance), len(right.units)
    )
    pair_cosines = cosines[left_indices, right_indices].astype(np.float64)
    slack = left.slack[left_indices] + right.slack[right_indices]
    is_candidate = (
        np.arccos(np.clip(pair_cosines + tolerance, -1, 1)) <= threshold_angle + slack
    )
    is_guaranteed = (
        np.arccos(np.clip(pair_cosines - tolerance, -1, 1)) < threshold_angle - slack
    )
    return (
        left_indices[is_candidate],
        right_indices[is_candidate],
        is_guaranteed[is_candidate],
    )
