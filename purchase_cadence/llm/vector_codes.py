"""4-bit scalar quantization of vectors, used to prune nearly all candidate pairs with no false negatives.

The last byte of a code bounds its quantization error, the angle between the code and its vector. By the triangle
inequality, the angle between two codes is at most the angle between their vectors plus both error bounds.
"""

import numpy as np

QUANTIZATION_LEVELS = 16
ANGLE_STEP = np.pi / 256
# Maps each byte to the two quantized values packed into it.
_DECODE_TABLE = (
    np.column_stack(np.divmod(np.arange(QUANTIZATION_LEVELS**2), QUANTIZATION_LEVELS))
    - (QUANTIZATION_LEVELS - 1) / 2
).astype(np.float32)


def encode(unit_vectors: np.ndarray) -> np.ndarray:
    """Quantize each unit vector into a row of bytes."""
    unit_vectors = np.pad(unit_vectors, [(0, 0), (0, unit_vectors.shape[1] % 2)])
    levels = np.rint(
        (unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True) + 1)
        * (QUANTIZATION_LEVELS - 1)
        / 2
    ).astype(np.uint8)
    codes = np.pad(
        QUANTIZATION_LEVELS * levels[:, ::2] + levels[:, 1::2], [(0, 0), (0, 1)]
    )
    angular_errors = np.arccos(
        np.minimum((_decode_unit_vectors(codes) * unit_vectors).sum(axis=1), 1)
    )
    # Add one step to allow for float32 rounding error.
    codes[:, -1] = np.ceil(angular_errors / ANGLE_STEP) + 1
    return codes


def may_reach_cosine(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a mask of the (left, right) code pairs whose vectors may have cosine similarity >= `min_cosine`."""
    max_angles = np.arccos(min_cosine) + ANGLE_STEP * (
        left[:, -1] + float(right[:, -1].max())
    )
    cosine_thresholds = np.where(
        max_angles < np.pi, np.cos(max_angles), -np.inf
    ).astype(np.float32)
    return (
        _decode_unit_vectors(left) @ _decode_unit_vectors(right).T
        >= cosine_thresholds[:, None]
    )


def _decode_unit_vectors(codes: np.ndarray) -> np.ndarray:
    vectors = _DECODE_TABLE.take(codes[:, :-1], axis=0).reshape(len(codes), -1)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
