"""Plan sequence packing from a length histogram using non-negative least squares (based on Krell et al., 2021).

The cost depends on the number of distinct lengths, not on the number of pieces.
"""

from __future__ import annotations

import bisect
from collections import Counter

import numpy as np

# The contents of one sequence as (piece length, piece count) pairs.
Pattern = tuple[tuple[int, int], ...]

_FIT_STEPS = 150


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that exactly fill a sequence.

    Each column is one pattern, and 0 marks an empty slot.
    """
    capacity = len(histogram) - 1
    observed = histogram > 0
    observed[0] = True
    longest, middle = (
        grid.ravel()
        for grid in np.meshgrid(*[np.flatnonzero(observed)[::-1]] * 2, indexing="ij")
    )
    patterns = np.stack([longest, middle, capacity - longest - middle])
    patterns = patterns.compress(
        (longest >= middle) & (middle >= patterns[2]) & (patterns[2] >= 0), axis=1
    )
    return patterns.compress(observed[patterns[2]], axis=1)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, n_steps: int = _FIT_STEPS
) -> np.ndarray:
    """Fit non-negative pattern repeat counts to the histogram by weighted least squares.

    Multiplicative updates (Daube-Witherspoon and Muehllehner, 1986) keep the counts non-negative. Errors are
    weighted higher for long pieces, which are hard to place later, and lower for frequent lengths.
    """
    weights = np.arange(len(histogram)) ** 2 / np.maximum(histogram, 1)

    def sum_by_pattern(counts: np.ndarray) -> np.ndarray:
        return sum((weights * counts)[lengths] for lengths in patterns)

    target, repeats = sum_by_pattern(histogram), np.ones(patterns.shape[1])
    for _ in range(n_steps):
        repeats *= target / sum_by_pattern(
            sum(np.bincount(lengths, repeats, len(histogram)) for lengths in patterns)
        )
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Counter[Pattern]:
    """Round repeat counts to integers, capped by the available pieces. Remainders carry over to the next pattern."""
    rounded = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    available, plan = histogram.tolist(), Counter()
    for lengths, n_requested in zip(
        patterns.T[rounded > 0].tolist(), rounded[rounded > 0].tolist(), strict=True
    ):
        pattern = tuple(Counter(filter(None, lengths)).items())
        n_sequences = min(
            n_requested, *(available[length] // n for length, n in pattern)
        )
        for length, n in pattern:
            available[length] -= n * n_sequences
        plan[pattern] += n_sequences
    return +plan


def pack_best_fit(histogram: np.ndarray) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing, treating sequences with the same pattern as one group."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, Pattern, int]] = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space, pattern, n_sequences = groups.pop(
                bisect.bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            bisect.insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                bisect.insort(groups, (free_space, pattern, n_sequences - n_filled))
            n_remaining -= per_sequence * n_filled
    plan = Counter()
    for _, pattern, n_sequences in groups:
        plan[pattern] += n_sequences
    del plan[()]
    return plan


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return pattern repeat counts that pack exactly ``histogram[n]`` pieces of each length ``n``.

    The last index of the histogram is the sequence capacity. Pieces left over after fitting and rounding are
    packed with best-fit decreasing.
    """
    patterns = enumerate_patterns(histogram)
    plan = round_repeats(patterns, fit_repeats(patterns, histogram), histogram)
    residual = histogram.copy()
    for pattern, n_sequences in plan.items():
        for length, n in pattern:
            residual[length] -= n * n_sequences
    return plan + pack_best_fit(residual)
