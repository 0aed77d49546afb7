"""Pairwise cosine similarity thresholding between two blocks of vectors, in double precision."""

import numpy as np
import pyarrow as pa

# Floating-point error in a computed cosine similarity is well below this tolerance.
ROUNDING_MARGIN = 1e-9


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack non-zero vectors of equal dimension as rows, scaling each by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def cosine_threshold_mask(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the row pairs from ``left`` and ``right`` whose cosine similarity is at least ``threshold``.

    Pairs near the threshold are recomputed individually, so results do not depend on how vectors are split into blocks.
    """
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    similarities = (left / left_norms[:, None]) @ (right / right_norms[:, None]).T
    mask = similarities >= threshold + ROUNDING_MARGIN
    for flat_index in np.flatnonzero(
        mask ^ (similarities >= threshold - ROUNDING_MARGIN)
    ):
        i, j = divmod(flat_index, len(right))
        mask[i, j] = (left[i] * right[j]).sum() / (
            left_norms[i] * right_norms[j]
        ) >= threshold
    return mask


def close_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``left`` and ``right`` row indices of all pairs selected by :func:`cosine_threshold_mask`."""
    return np.divmod(
        np.flatnonzero(cosine_threshold_mask(left, right, threshold)), len(right)
    )
