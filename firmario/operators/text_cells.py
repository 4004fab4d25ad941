"""Compare texts within cells, which are hash buckets of bounded size.

A text has dozens of join keys, whose total size is many times its own. Spark therefore shuffles the text itself, once
to each cell that its keys map to. Key matching and scoring run inside the cell, so false positives are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.functions.arrays import mix64, ranges, find_runs
from firmario.functions.text import pad_words
from firmario.operators.tiles import assign_tiles
from firmario.sizing import task_count
from firmario.workspace import materialize

TEXTS_PER_CELL = 30_000
# Trigrams are counted in a fixed-size table indexed by this many leading bits of their hashes.
SLOT_BITS = 18
# Tolerance that prevents floating-point error from tightening a bound.
EPSILON = 1e-9
_CELLS_PER_BLOCK = 3
_CELLS_PER_TASK = 16
_COMPARISONS_PER_BATCH = 1 << 17

# Parallel arrays: row index of the first text, row index of the second text, and similarity score.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def collect_frequencies(counts: DataFrame) -> np.ndarray:
    """Sum ``(slot, count)`` rows and collect the totals into an array indexed by slot."""
    totals = counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    frequencies = np.zeros(1 << SLOT_BITS, np.float32)
    frequencies[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return frequencies


def hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    """Map trigram hashes to their slots in the frequency table."""
    return (hashes >> (64 - SLOT_BITS)).view(np.int64)


def trigram_hashes(padded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and a collision-free hash for each trigram in ``pad_words`` output, duplicates included."""
    joined = "".join(padded.to_numpy(zero_copy_only=False))
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    is_trigram = (chars[1:-1] != ord(" ")) | (chars[2:] != ord(" "))
    text_idx = np.repeat(np.arange(len(padded)), pc.utf8_length(padded).to_numpy())
    return text_idx[:-2][is_trigram], mix64(
        (chars[:-2] << 42 | chars[1:-1] << 21 | chars[2:])[is_trigram]
    )


class TrigramSets:
    """Trigram sets for a batch of texts, stored in flat arrays with each set sorted by ascending frequency."""

    def __init__(self, padded: pa.Array, frequencies: np.ndarray) -> None:
        text_idx, hashes = trigram_hashes(padded)
        encoded = pa.array(hashes).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        order = np.lexsort((unique_hashes, frequencies[hashes_to_slots(unique_hashes)]))
        members = np.sort(
            text_idx << 32 | np.argsort(order)[encoded.indices.to_numpy()]
        )
        self._members = members[find_runs(members)[0]]
        self.owners, self.hashes = (
            self._members >> 32,
            unique_hashes[order][self._members & 0xFFFFFFFF],
        )
        self.sizes = np.bincount(self.owners, minlength=len(padded))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def candidates(
        self,
        set_idx: np.ndarray,
        keys: np.ndarray,
        family_ids: np.ndarray,
        threshold: float,
        leaders_only: bool = False,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of distinct candidate pairs: sets that share a key and have different family IDs.

        ``set_idx`` gives the set of each key and must be sorted. Each bit that differs between two bitmaps implies
        a trigram found in only one of the sets, so pairs whose Hamming distance is too large are pruned.
        With ``leaders_only``, sets are paired only with the first set of each key.
        """
        bitmaps = np.zeros((len(self.sizes), 4), np.uint64)
        np.bitwise_or.at(
            bitmaps.ravel(),
            4 * self.owners + (self.hashes >> 62).view(np.int64),
            1 << (self.hashes & 63),
        )
        folded = np.bitwise_or.reduce(bitmaps, axis=1)
        slack = self.sizes * ((1 - threshold) / (1 + threshold)) + EPSILON
        codes = (
            pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64) << 32
            | family_ids[set_idx]
        )
        order = np.argsort(codes, kind="stable")
        # Sets with the same key and a lower family ID are the ``n_earlier`` postings starting at ``offsets``.
        postings, (offsets, n_earlier) = set_idx[order], np.zeros(
            (2, len(keys)), np.int64
        )
        offsets[order] = np.repeat(*find_runs(codes[order] >> 32))
        n_earlier[order] = np.repeat(*find_runs(codes[order])) - offsets[order]
        n_earlier = np.minimum(n_earlier, 1) if leaders_only else n_earlier
        batch_ids = (np.cumsum(n_earlier) - n_earlier)[
            np.repeat(*find_runs(set_idx))
        ] // _COMPARISONS_PER_BATCH
        for start, length in zip(*find_runs(batch_ids), strict=True):
            batch = slice(start, start + length)
            a = np.repeat(set_idx[batch], n_earlier[batch])
            b = postings[ranges(offsets[batch], n_earlier[batch])]
            candidate_idx = np.flatnonzero(
                np.bitwise_count(folded[a] ^ folded[b]) <= slack[a] + slack[b]
            )
            a, b = a[candidate_idx], b[candidate_idx]
            is_candidate = (
                np.bitwise_count(bitmaps.take(a, 0) ^ bitmaps.take(b, 0)).sum(axis=1)
                <= slack[a] + slack[b]
            )
            yield np.divmod(np.unique(a[is_candidate] << 32 | b[is_candidate]), 1 << 32)

    def scores(
        self, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return Jaccard similarities, intersection sizes and the flat-array positions of shared trigrams in ``a``."""
        positions = ranges(self.starts[a], self.sizes[a])
        pair_idx = np.repeat(np.arange(len(a)), self.sizes[a])
        lookup_keys = self._members[positions] + ((b - a) << 32)[pair_idx]
        is_shared = (
            self._members.take(self._members.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        n_shared = np.bincount(pair_idx[is_shared], minlength=len(a))
        return (
            n_shared / (self.sizes[a] + self.sizes[b] - n_shared),
            n_shared,
            positions[is_shared],
        )


def _repartition_by_tile(members: DataFrame, all_pairs: bool) -> DataFrame:
    """Repartition rows by ``tile``. Each cell is a single tile unless it is oversized and has to be split."""
    block_size = _CELLS_PER_BLOCK * TEXTS_PER_CELL
    cell_sizes = materialize(members.groupBy("cell").count())
    n_rows, max_cell_size = (
        cell_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    tiles = members.withColumns({"tile": F.col("cell"), "side": F.lit(0)})
    if max_cell_size > 2 * block_size:
        oversized_cells = F.broadcast(
            cell_sizes.filter(F.col("count") > 2 * block_size)
        )
        rows = members.join(oversized_cells, "cell").withColumns(
            {"group": F.col("cell"), "node": F.xxhash64("row")}
        )
        if all_pairs:
            split_tiles = assign_tiles(
                materialize(rows.withColumn("part", F.col("family"))),
                F.lit(1),
                block_size,
            )
        else:
            # Salt each row into up to two blocks, so that edges within blocks can still connect the whole cell.
            salts = [
                F.pmod(
                    F.xxhash64("cell", "node", F.lit(i)),
                    F.ceil(F.col("count") / block_size),
                )
                for i in range(2)
            ]
            salted = rows.withColumn(
                "draw", F.explode(F.array_distinct(F.array(*salts)))
            )
            split_tiles = salted.withColumns(
                {"tile": F.xxhash64("cell", "draw"), "side": F.lit(0)}
            )
        tiles = tiles.join(oversized_cells, "cell", "anti").unionByName(
            split_tiles.select(*tiles.columns)
        )
    return tiles.repartition(
        max(task_count(members), n_rows // (_CELLS_PER_TASK * TEXTS_PER_CELL)), "tile"
    )


def pairs_in_cells(
    members: DataFrame,
    compare: Callable[[pa.Table, np.ndarray], Iterator[Pairs]],
    all_pairs: bool = True,
) -> DataFrame:
    """Apply ``compare`` to the ``(cell, family, row, ...)`` rows of each cell and return ``(a, b, score)`` pairs.

    ``row`` is a struct with a ``text`` field. ``compare`` receives rows from one cell with their ``padded`` words,
    and their families as dense integer IDs. With ``all_pairs``, any two rows of a cell from different families
    are paired in exactly one call.
    """

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).combine_chunks()
        rows = tile["row"].chunk(0)
        side = tile["side"].to_numpy()
        family_ids = (
            pc.rank(tile["family"], tiebreaker="dense").to_numpy().astype(np.int64)
        )
        for a, b, scores in compare(tile, family_ids):
            if (mask := side[a] + side[b] == 0).any():
                yield pa.record_batch(
                    {
                        "a": rows.take(a[mask]),
                        "b": rows.take(b[mask]),
                        "score": scores[mask],
                    }
                )

    schema = members.select(
        F.col("row").alias("a"), F.col("row").alias("b"), F.lit(0.0).alias("score")
    ).schema
    tiles = _repartition_by_tile(members, all_pairs).withColumn(
        "padded", pad_words("row.text")
    )
    return tiles.groupBy("tile").applyInArrow(compare_tile, schema)
