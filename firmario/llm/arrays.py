"""Array helpers that run inside tasks: cutting batches into blocks, and hashing words and word sequences."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmario.functions.arrays import mix64, find_runs
from firmario.functions.arrays import ranges as ranges

BLOCK_BYTES = 2 << 20
# The increment of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# So many hashes stay in the processor's cache from one pass over them to the next.
_CACHED_HASHES = 1 << 13
WHITE_SPACE = b" \t\n\v\f\r"

Portion = TypeVar("Portion")


class TokenizedTexts(NamedTuple):
    """The words of several texts, one after the other; text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``.

    ``starts`` and ``ends`` are offsets into the UTF-8 bytes of all the texts.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def permutation_multipliers(n: int) -> np.ndarray:
    """``n`` fixed odd multipliers, each of which puts 64-bit hashes in another order."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def byte_lookup_table(members: Iterable[int]) -> np.ndarray:
    """A table that tells for each of the 256 bytes whether it is one of the members."""
    return np.isin(np.arange(256), list(members))


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would otherwise keep its peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)


@cache
def settle_worker() -> None:
    """Set the loaded libraries aside, once: a worker collects garbage after each task, and would walk through them."""
    gc.collect()
    gc.freeze()


def iter_with_memory_release(portions: Iterable[Portion]) -> Iterator[Portion]:
    """The same portions of work, with freed memory handed back after each."""
    for portion in portions:
        yield portion
        release_memory()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of whole rows with at most ``block_bytes`` of ``text``, plus one row."""
    for batch in iter_with_memory_release(batches):
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for start, length in zip(
            *find_runs((np.cumsum(sizes) - sizes) // block_bytes), strict=True
        ):
            yield batch.slice(start, length)


def list_spans(lists: pa.ListArray) -> Iterator[slice]:
    """For each list, where its elements lie in ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy()
    return (
        slice(start, stop) for start, stop in pairwise((offsets - offsets[0]).tolist())
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some non-null texts, and the offsets at which each begins and the last one ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty stretches of bytes, eight bytes at a time."""
    eight_bytes = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_chunks(places: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = eight_bytes[places]
        chunks &= _LOW_BYTE_MASKS.take(np.minimum(bytes_left, 8))
        chunks += bytes_left.view(np.uint64) * GOLDEN_RATIO_64
        return mix64(chunks)

    # Most words are one chunk, so only the longer ones are laid out chunk by chunk.
    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    longer = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[longer] - 1) >> 3
    first_chunks = np.cumsum(n_chunks) - n_chunks
    places = np.repeat(starts[longer] + 8 - 8 * first_chunks, n_chunks) + 8 * np.arange(
        n_chunks.sum()
    )
    hashes[longer] += np.add.reduceat(
        hash_chunks(places, np.repeat(ends[longer], n_chunks) - places), first_chunks
    )
    return hashes


def find_word_offsets(
    data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, ...]:
    """Where the words start and where they end, in the bytes of some texts that begin at the offsets."""
    in_word = np.ones(len(data) + 2, bool)
    is_separator = byte_lookup_table(separators)
    in_word[[0, -1]] = False
    # Comparing with each range of separators is much faster than looking up every byte.
    for first, length in zip(*find_runs(is_separator), strict=True):
        if is_separator[first]:
            in_word[1:-1] &= data - np.uint8(first) > np.uint8(length - 1)
    is_edge = in_word[1:] != in_word[:-1]
    is_edge[offsets] = True
    return np.flatnonzero(is_edge & in_word[1:]), np.flatnonzero(is_edge & in_word[:-1])


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split non-null texts at the separators and hash each word to 64 bits, with A to Z in lower case."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    starts, ends = find_word_offsets(data, offsets, separators)
    return TokenizedTexts(
        _hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends
    )


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each ``width`` consecutive word hashes."""
    shingles = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for first in range(0, len(shingles), _CACHED_HASHES):
        some = shingles[first : first + _CACHED_HASHES]
        own = words[first : first + len(some) + width - 1].astype(np.uint64, copy=False)
        for place in range(width):
            some *= GOLDEN_RATIO_64
            some += own[place : place + len(some)]
        some[:] = mix64(some)
    return shingles
