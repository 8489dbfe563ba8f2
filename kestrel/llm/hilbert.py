"""Positions of points along a Hilbert curve in any number of dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of each row of grid ``cells``, unsigned and below 2**bits.

    Neighbours on the curve are neighbours in the grid. Dimensions times ``bits`` must be at most
    63. The axes are reflected and swapped from the coarsest bit down, which turns coordinates
    into the transposed place on the curve, whose bits are then put in order.
    """
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        low = (one << np.uint64(level)) - one
        for axis in x:
            high = (axis >> np.uint64(level) & one).astype(bool)
            swap = np.where(high, np.uint64(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> np.uint64(level) & one, (one << np.uint64(level)) - one, np.uint64(0))
    x ^= turn
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << one | axis >> np.uint64(level) & one
    return keys
