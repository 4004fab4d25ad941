"""Split candidate groups into tiles of bounded size that cover every pair to be compared."""

from __future__ import annotations

import numpy as np

from firmario.operators.tiles import assign_tiles

__all__ = ["assign_tiles", "open_pairs"]


def open_pairs(
    side: np.ndarray, part: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left indices, right indices, and a boolean mask of the pairs to compare."""
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    pair_mask = part[left, None] != part[right]
    return left, right, pair_mask if side.any() else np.triu(pair_mask)
