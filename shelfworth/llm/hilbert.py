"""Sort keys based on randomly rotated and shifted Hilbert curves."""

from __future__ import annotations

import numpy as np

# Number of dimensions and bits per dimension. The resulting index fits in a 64-bit integer.
AXES = 12
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of integer coordinates below ``2 ** bits``.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the curve's reflections and
    axis swaps from the coarsest level down, then decode the interleaved bits as a Gray code.
    """
    axes = cells.astype(np.int64)
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            high_bit = axis >> level & 1
            swap_mask = np.where(high_bit, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(high_bit, low_mask, swap_mask)
            axis ^= swap_mask
            index = index << 1 | (index & 1 ^ high_bit)
    return index


def compute_curve_keys(
    unit_vectors: np.ndarray, curve_id: int, seed: int
) -> np.ndarray:
    """Randomly project and shift unit vectors, then return their indices on one Hilbert curve.

    Projected coordinates are approximately standard normal, so the grid spans four standard
    deviations on either side of zero.
    """
    rng = np.random.default_rng([seed, curve_id])
    dim = unit_vectors.shape[1]
    rotation = np.linalg.qr(rng.normal(size=(max(dim, AXES), AXES))).Q[:dim]
    points = unit_vectors @ rotation * np.sqrt(max(dim, AXES)) + rng.uniform(
        -0.5, 0.5, AXES
    )
    cells = np.clip((points / 8 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_index(cells.T, BITS)
