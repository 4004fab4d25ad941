"""Generate join keys such that any two similar texts share a key and few dissimilar texts do.

Each text's trigrams are sorted by ascending global frequency. Two similar texts must share a trigram in the
prefixes of both lists, so only prefix trigrams become keys (prefix filtering; Bayardo, Ma and Srikant, "Scaling
Up All Pairs Similarity Search", 2007). The trigram vocabulary is limited, so in a large table even rare trigrams
occur often; a frequent trigram is therefore combined with a second one into a much more selective composite key
(Wang et al., "Local Similarity Search for Unstructured Text", 2016). A small bitmap (Sandes, Teodoro and Melo,
"Bitmap Filter", 2020) prunes nearly all false positives, and the remaining candidates are scored on their full
trigram sets. None of these steps introduces false negatives.

A small group of texts is compared in one cell. A large group is partitioned across many cells by each key's first
trigram, so a text is shuffled about once per prefix trigram, regardless of how many keys it has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmario.functions.arrays import mix64, ranges
from firmario.functions.text import pad_words
from firmario.operators import text_cells
from firmario.operators.text_cells import (
    EPSILON,
    Pairs,
    TrigramSets,
    hashes_to_slots,
    trigram_hashes,
)
from firmario.workspace import materialize, materialize_and_count

# Once a trigram occurs in this many texts of a group, its comparisons cost more than building composite keys.
COMMON_TRIGRAM_THRESHOLD = 512


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots, counts = np.unique(
            hashes_to_slots(trigram_hashes(batch[0])[1]), return_counts=True
        )
        yield pa.record_batch({"slot": slots, "count": counts})


@dataclass(frozen=True)
class _KeyRule:
    """Rules for generating join keys and assigning them to cells.

    A key is a pair of positions in a :class:`TrigramSets`; the positions are equal for a single-trigram key.
    """

    threshold: float
    common_from: int
    frequencies: np.ndarray
    n_texts: int
    texts_per_cell: int

    def _n_leading(self, sizes: np.ndarray) -> np.ndarray:
        """Return the length of the prefix that must contain the rarest trigram shared with any similar set.

        The second-rarest shared trigram is at most one position past the prefix.
        """
        return np.minimum(
            sizes - np.ceil(sizes * self.threshold - EPSILON).astype(np.int64) + 1,
            sizes,
        )

    def _keys(
        self, sets: TrigramSets, pos1: np.ndarray, is_composite: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand prefix positions into keys, returned as the positions of their first and second trigrams.

        A trigram with composite keys also gets a single-trigram key if one shared trigram can meet the threshold.
        """
        sizes = sets.sizes[sets.owners[pos1]]
        starts = sets.starts[sets.owners[pos1]]
        prefix_lengths = self._n_leading(sizes)
        min_pos2 = pos1 + (is_composite & (prefix_lengths < sizes))
        n_keys = np.where(
            is_composite, starts + np.minimum(prefix_lengths + 1, sizes) - min_pos2, 1
        )
        return np.repeat(pos1, n_keys), ranges(min_pos2, n_keys)

    def _n_homes(
        self, sets: TrigramSets, texts: pa.Table, pos1: np.ndarray
    ) -> np.ndarray:
        """Return how many cells each first trigram's keys are spread over, using the second trigram as a salt."""
        group_fraction = texts["n_group"].to_numpy()[sets.owners[pos1]] / self.n_texts
        estimated_counts = (
            self.frequencies[hashes_to_slots(sets.hashes[pos1])] * group_fraction
        )
        return (estimated_counts / (3 * self.texts_per_cell)).astype(np.int64) + 1

    def _homes(
        self, sets: TrigramSets, texts: pa.Table, pos1: np.ndarray, pos2: np.ndarray
    ) -> np.ndarray:
        """Return each key's cell index within its group."""
        hash1, hash2 = (
            sets.hashes[positions].astype(np.uint32) for positions in (pos1, pos2)
        )
        return (hash1 + hash2 % self._n_homes(sets, texts, pos1)) % texts[
            "n_cells"
        ].to_numpy()[sets.owners[pos1]]

    def homes_of_texts(self, texts: pa.Table) -> pa.Array:
        """Return the distinct cell indices that each text's keys map to."""
        sets = TrigramSets(texts["padded"], self.frequencies)
        pos1 = ranges(sets.starts, self._n_leading(sets.sizes))
        pos1, pos2 = self._keys(sets, pos1, self._n_homes(sets, texts, pos1) > 1)
        cells = np.unique(
            sets.owners[pos1] << 32 | self._homes(sets, texts, pos1, pos2)
        )
        return pa.ListArray.from_arrays(
            cells.searchsorted(np.arange(len(texts) + 1) << 32), cells & 0xFFFFFFFF
        )

    def compare(
        self, texts: pa.Table, family_ids: np.ndarray, leaders_only: bool
    ) -> Iterator[Pairs]:
        """Yield the similar pairs in one cell.

        Two texts may share several cells. Unless ``leaders_only`` is set, a pair is deduplicated by emitting it
        only from the cell that its two rarest shared trigrams map to.
        """
        sets = TrigramSets(texts["padded"], self.frequencies)
        cell_idx = texts["home"][0].as_py()
        pos1 = ranges(sets.starts, self._n_leading(sets.sizes))
        pos1 = pos1[
            (self._n_homes(sets, texts, pos1) > 1)
            | (self._homes(sets, texts, pos1, pos1) == cell_idx)
        ]
        group_hashes = texts["group_hash"].to_numpy().view(np.uint64)
        codes = (
            pa.array(group_hashes[sets.owners[pos1]] + sets.hashes[pos1])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_composite = (np.bincount(codes)[codes] >= self.common_from) | (
            self._n_homes(sets, texts, pos1) > 1
        )
        pos1, pos2 = self._keys(sets, pos1, is_composite)
        in_cell = self._homes(sets, texts, pos1, pos2) == cell_idx
        pos1, pos2 = pos1[in_cell], pos2[in_cell]
        keys = (
            mix64(group_hashes[sets.owners[pos1]] + sets.hashes[pos1])
            + sets.hashes[pos2]
        )
        for a, b in sets.candidates(
            sets.owners[pos1], keys, family_ids, self.threshold, leaders_only
        ):
            scores, n_shared, positions = sets.scores(a, b)
            matches = np.flatnonzero(scores >= self.threshold)
            if not leaders_only:
                rarest = (np.cumsum(n_shared) - n_shared)[matches]
                matches = matches[
                    self._homes(
                        sets,
                        texts,
                        positions[rarest],
                        positions[rarest + (n_shared[matches] > 1)],
                    )
                    == cell_idx
                ]
            yield a[matches], b[matches], scores[matches]


class KeyedTexts:
    """Distinct texts prepared for a similarity self-join within each group.

    ``sets`` holds the rows of ``texts`` with an added ``set_id``.
    """

    def __init__(
        self,
        texts: DataFrame,
        within: Sequence[str],
        threshold: float,
        common_from: int,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}"
            )
        self.within = list(within)
        self.sets, n_texts = materialize_and_count(
            texts.withColumn("set_id", F.monotonically_increasing_id())
        )
        counts = self.sets.select(pad_words("text")).mapInArrow(
            _count_trigrams, "slot BIGINT, count BIGINT"
        )
        frequencies = text_cells.collect_frequencies(counts)
        self._rule = _KeyRule(
            threshold, common_from, frequencies, n_texts, text_cells.TEXTS_PER_CELL
        )

    def pairs(
        self,
        family_id: Column,
        sets: DataFrame | None = None,
        leaders_only: bool = False,
    ) -> DataFrame:
        """Return one ``(a, b, score)`` row per pair of similar ``sets``, where ``a`` has the greater ``family_id``.

        ``family_id`` must be non-null, and sets with the same value are not compared.
        With ``leaders_only``, a text is compared with only one representative per key, and pairs may be duplicated.
        """
        members = self._in_cells(self.sets if sets is None else sets, family_id)
        compare = partial(self._rule.compare, leaders_only=leaders_only)
        pairs = text_cells.pairs_in_cells(members, compare, all_pairs=not leaders_only)
        for name in self.within:
            pairs = pairs.filter(F.col("a")[name] == F.col("b")[name])
        return pairs

    def _in_cells(self, sets: DataFrame, family_id: Column) -> DataFrame:
        """Replicate each set once per ``cell`` that its keys map to. Small groups share cells."""
        rule = self._rule
        group_hash = F.xxhash64(F.lit(0), *self.within).alias("group_hash")

        def assign_cells(
            padded: pa.Array, n_group: pa.Array, n_cells: pa.Array
        ) -> pa.Array:
            return rule.homes_of_texts(
                pa.table({"padded": padded, "n_group": n_group, "n_cells": n_cells})
            )

        rows = sets.select(
            group_hash,
            family_id.alias("family"),
            F.struct(*self.sets.columns).alias("row"),
        )
        shared_cell = F.pmod(
            "group_hash", F.lit(4 * rule.n_texts // rule.texts_per_cell + 1)
        )
        unsplit = rows.selectExpr(
            "*", "0L AS n_group", "1L AS n_cells", "0L AS home"
        ).withColumn("cell", shared_cell)
        if rule.n_texts <= rule.texts_per_cell:
            return unsplit
        n_cells = F.ceil(
            F.sum(F.length("text") * (1 - rule.threshold) + 1) / rule.texts_per_cell
        )
        groups = self.sets.groupBy(group_hash).agg(
            F.count("*").alias("n_group"), n_cells.alias("n_cells")
        )
        large_groups = F.broadcast(
            materialize(groups.filter(F.col("n_group") > rule.texts_per_cell))
        )
        cell_indices = F.arrow_udf(assign_cells, "ARRAY<BIGINT>")(
            pad_words("row.text"), "n_group", "n_cells"
        )
        replicated = rows.join(large_groups, "group_hash").withColumn(
            "home", F.explode(cell_indices)
        )
        replicated = replicated.withColumn("cell", F.xxhash64("group_hash", "home"))
        return unsplit.join(large_groups, "group_hash", "anti").unionByName(replicated)
