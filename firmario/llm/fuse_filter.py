"""Binary fuse filters (Graf and Lemire, 2022): static membership filters for 64-bit keys at about nine bits per key.

There are no false negatives, and the false positive rate is 1 in 256.
"""

from __future__ import annotations

import itertools
import math

import numpy as np

from firmario.llm.arrays import GOLDEN_RATIO_64, mix64

_HEADER_BYTES = 24


def _segment_layout(n_keys: int) -> tuple[int, int]:
    """Return the segment length and the number of segments that can hold a key's first slot."""
    n = max(n_keys, 2)
    # Sizing formulas from the paper for 3-wise filters (three slots per key).
    segment_length = 1 << min(18, int(math.log(n, 3.33) + 2.25))
    slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6, n))
    return segment_length, max(1, math.ceil(n * slots_per_key / segment_length) - 2)


def _locate(keys: np.ndarray, header: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's three slots, which lie in consecutive segments, and its fingerprint."""
    seed, segment_length, n_segments = header
    hashes = mix64(mix64(keys) + seed)
    segments = (((hashes >> 32) * n_segments) >> 32)[:, None] + np.arange(
        3, dtype=np.uint64
    )
    offsets = (
        mix64(hashes + GOLDEN_RATIO_64)[:, None] >> np.array([0, 20, 40], np.uint64)
    ) % segment_length
    return (segments * segment_length + offsets).astype(np.int64), hashes.astype(
        np.uint8
    )


def _peel(slots: np.ndarray, n_slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys that occupy a singleton slot, and return the key indices and slots of each round."""
    slot_counts = np.bincount(slots.ravel(), minlength=n_slots)
    key_index_sums = np.zeros(n_slots, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.repeat(np.arange(len(slots)), 3))
    rounds = []
    singleton_slots = np.flatnonzero(slot_counts == 1)
    while len(singleton_slots):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        rounds.append((key_indices, singleton_slots[first_indices]))
        affected_slots = slots[key_indices].ravel()
        np.subtract.at(slot_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.repeat(key_indices, 3))
        singleton_slots = affected_slots[slot_counts[affected_slots] == 1]
    return rounds


def build_filter(keys: np.ndarray) -> bytes:
    """Build a serialised filter from unsigned 64-bit keys. Duplicate keys are allowed."""
    keys, _ = np.unique(keys, return_counts=True)
    segment_length, n_segments = _segment_layout(len(keys))
    table = np.zeros((n_segments + 2) * segment_length, np.uint8)
    for seed in itertools.count():
        header = np.array([seed, segment_length, n_segments], "<u8")
        slots, fingerprints = _locate(keys, header)
        rounds = _peel(slots, len(table))
        if sum(len(peeled) for peeled, _ in rounds) == len(keys):
            break
    for peeled, singleton_slots in reversed(rounds):
        table[singleton_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
            table[slots[peeled]], axis=1
        )
    return header.tobytes() + table.tobytes()


def may_contain(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that may be in the serialised filter."""
    slots, fingerprints = _locate(keys, np.frombuffer(data[:_HEADER_BYTES], "<u8"))
    return (
        np.bitwise_xor.reduce(
            np.frombuffer(data, np.uint8, offset=_HEADER_BYTES)[slots], axis=1
        )
        == fingerprints
    )
