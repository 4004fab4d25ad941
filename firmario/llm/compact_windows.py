"""Compact window generation (after Feng and Deng, 2021) and overlap verification for aligned passages."""

from __future__ import annotations

import numpy as np

from firmario.llm.arrays import ranges, find_runs

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_N_SLOTS = 1 << 18


def _sliding_window_minima(values: np.ndarray, span: int) -> np.ndarray:
    """Return the values that are the minimum of some window of length ``span``. Input values must be distinct."""
    width = 1
    while step := min(width, span - width):
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values[find_runs(values)[0]]


def _find_previous_smaller(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the previous smaller and previous smaller-or-equal element for each rank.

    The first and last ranks must be sentinels smaller than all others. Pointer jumping skips ranges already searched.
    """
    prev_smaller = np.arange(-1, len(ranks) - 1)
    prev_equal = np.zeros(len(ranks), np.int64)
    active = prev_smaller[2:].copy()
    candidates = prev_smaller[1:-1].copy()
    diffs = ranks[:-2] - ranks[1:-1]
    while len(unresolved := (diffs >= 0).nonzero()[0]):
        if len(tied := (diffs == 0).nonzero()[0]):
            prev_equal[active[tied]] = np.maximum(
                prev_equal[active[tied]], candidates[tied]
            )
        active = active[unresolved]
        candidates = prev_smaller[candidates[unresolved]]
        prev_smaller[active], diffs = candidates, ranks[candidates] - ranks[active]
    return prev_smaller, np.maximum(prev_smaller, prev_equal)


def _node_depths(parents: np.ndarray) -> np.ndarray:
    """Return the depth of each node. Node 0 is the root and is its own parent."""
    depths = np.minimum(np.arange(len(parents)), 1)
    while parents.any():
        depths = depths + depths[parents]
        parents = parents[parents]
    return depths.astype(np.min_scalar_type(depths.max()))


def compact_windows(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, span: int
) -> np.ndarray:
    """Return each sequence's Cartesian tree nodes covering at least ``span`` values, as rows left, centre and right.

    The sequences are ``values[start:stop]``. Every subsequence within ``[left, right)`` that includes ``centre`` has
    its minimum there. Values are compared by their upper 32 bits, with ties going to the leftmost. A node extends to
    the nearest smaller value on each side, so all trees are built at once without a pass per level. Nodes are
    returned in level order, and a chain of equal values counts as one level.
    """
    if not (stops - starts >= span).any():
        return np.zeros((3, 0), np.int64)
    # Only a sliding-window minimum can be the centre or boundary of a node this wide.
    minima = _sliding_window_minima(
        values & ~_POSITION_MASK | np.arange(len(values), dtype=np.uint64), span
    )
    positions = np.concatenate(
        [[-1], (minima & _POSITION_MASK).view(np.int64), [len(values)]]
    )
    ranks = np.concatenate([[-1], (minima >> 32).view(np.int64), [-1]])
    prev_smaller, left_bound = _find_previous_smaller(ranks)
    next_smaller = len(ranks) - 1 - _find_previous_smaller(ranks[::-1])[0][::-1]

    first_indices = positions.searchsorted(starts)
    counts = np.maximum(positions.searchsorted(stops) - first_indices, 0)
    node_ids = ranges(first_indices, counts)
    starts = starts.repeat(counts)
    stops = stops.repeat(counts)
    prev_smaller = prev_smaller[node_ids]
    next_smaller = next_smaller[node_ids]
    nodes = np.stack(
        [
            np.maximum(positions[left_bound[node_ids]] + 1, starts),
            positions[node_ids],
            np.minimum(positions[next_smaller], stops),
        ]
    )
    # A node's parent is the larger of its two nearest smaller values, ignoring any outside its sequence.
    prev_smaller = prev_smaller * (positions[prev_smaller] >= starts)
    next_smaller = next_smaller * (nodes[2] < stops)
    parents = np.zeros(len(ranks), np.int64)
    parents[node_ids] = np.where(
        ranks[prev_smaller] > ranks[next_smaller], prev_smaller, next_smaller
    )
    wide_indices = np.flatnonzero(nodes[2] - nodes[0] >= span)
    return nodes.take(
        wide_indices[
            np.argsort(_node_depths(parents)[node_ids[wide_indices]], kind="stable")
        ],
        axis=1,
    )


def interval_coverage(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Count the intervals ``[start, stop)`` that cover each position in ``[0, length)``."""
    return np.cumsum(
        np.bincount(starts, minlength=length + 1)
        - np.bincount(stops, minlength=length + 1)
    )[:length]


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals ``[start, stop)`` and return them in sorted order."""
    starts, stops, is_boundary = (
        np.sort(starts),
        np.sort(stops),
        np.ones(len(starts) + 1, bool),
    )
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def moving_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Count true values per sliding window of ``width`` along the last axis, using the smallest dtype that fits."""
    padded = np.zeros(values.size + width - 1, np.min_scalar_type(width))
    padded[: values.size] = values.ravel()
    # Doubling the window width takes only a few vectorised additions, which is faster than a cumulative sum.
    sums, n = padded, 1
    for bit in f"{width:b}"[1:]:
        sums, n = sums[:-n] + sums[n:], 2 * n
        if bit == "1":
            sums, n = sums[:-1] + padded[n:], n + 1
    return sums.reshape(values.shape)[..., : max(0, values.shape[-1] - width + 1)]


def is_covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of the positions in ``[0, length)`` covered by any window ``[start, start + width)``."""
    is_start = np.zeros(length + width - 1, bool)
    is_start[width - 1 :][starts] = True
    return moving_sums(is_start, width) > 0


def _approx_isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Approximate ``np.isin`` with a few false positives and no false negatives; much cheaper than sorting both."""
    is_occupied = np.zeros(_N_SLOTS, bool)
    is_occupied[test_values.view(np.int64) & _N_SLOTS - 1] = True
    return is_occupied[values.view(np.int64) & _N_SLOTS - 1]


def shared_per_stretch(
    own: np.ndarray, source: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two equal-length shingle sequences over sliding windows of length ``span``.

    Returns a lower bound on the number of shared shingles for each window start, and the sorted positions of
    those shingles in ``own``. A shingle shifted by a word insertion or deletion still counts.
    """
    n_windows = len(own) - span + 1
    is_shared = own == source
    n_shared = moving_sums(is_shared, span)
    mismatches = np.flatnonzero(~is_shared)
    own_pos = mismatches[_approx_isin(own[mismatches], source[mismatches])]
    source_pos = mismatches[_approx_isin(source[mismatches], own[own_pos])]
    _, own_matches, source_matches = np.intersect1d(
        own[own_pos], source[source_pos], return_indices=True
    )
    own_pos = own_pos[own_matches]
    source_pos = source_pos[source_matches]
    starts = np.maximum(np.maximum(own_pos, source_pos) - span + 1, 0)
    stops = np.minimum(np.minimum(own_pos, source_pos) + 1, n_windows)
    if (in_window := starts < stops).any():
        is_shared[own_pos[in_window]] = True
        n_shared += interval_coverage(
            starts[in_window], stops[in_window], n_windows
        ).astype(n_shared.dtype)
    return n_shared, np.flatnonzero(is_shared)
