"""Hilbert curve indexing for grids with any number of dimensions (Skilling, 2004)."""

from __future__ import annotations

import numpy as np

GRID_BITS = 8


def compute_hilbert_keys(coordinates: np.ndarray) -> np.ndarray:
    """Encode each row of 8-bit coordinates as a byte key of the same length that sorts in Hilbert curve order."""
    axes = coordinates.T.astype(np.uint8, order="C")
    for level in range(GRID_BITS - 1, 0, -1):
        low_bits_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_bits_mask * (1 - is_bit_set)
            axes[0] ^= low_bits_mask * is_bit_set | swap_mask
            axis ^= swap_mask
    # Interleaving the bits of the transformed coordinates gives the Gray code of the Hilbert index.
    gray_code = np.unpackbits(axes.T[:, None, :], axis=1).reshape(len(coordinates), -1)
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)
