"""Positions on a Hilbert curve through a grid of any number of dimensions."""

from __future__ import annotations

import numpy as np


def positions(grid: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of each row of ``grid`` (whole numbers below ``2 ** bits``), as bytes in order.

    From the coarsest bit to the finest, each dimension either flips the part
    of the curve below it or swaps it with the first dimension's (Skilling's
    method); what is left is a Gray code of the position.
    """
    x = grid.T.astype(np.uint32).copy()
    if not x.size:
        return np.zeros((grid.shape[0], 0), np.uint8)
    for level in reversed(range(1, bits)):
        below = np.uint32((1 << level) - 1)
        for axis in x:
            high = (axis >> np.uint32(level)) & np.uint32(1) == 1
            swap = np.where(high, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.uint32)
    for level in range(1, bits):
        flips ^= np.where((x[-1] >> np.uint32(level)) & np.uint32(1) == 1, np.uint32((1 << level) - 1), np.uint32(0))
    x ^= flips
    planes = [(x >> np.uint32(level)) & np.uint32(1) for level in reversed(range(bits))]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)
