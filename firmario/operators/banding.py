"""Fast approximate text matching with MinHash LSH banding, which may miss pairs but has no false positives."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.functions.arrays import find_runs
from firmario.functions.text import trigrams
from firmario.operators import text_cells
from firmario.operators.text_cells import SLOT_BITS, Pairs, TrigramSets, hashes_to_slots
from firmario.sizing import ensure_parallelism
from firmario.workspace import materialize_and_count

# Large enough that a shared legal form alone rarely causes a band collision.
HASHES_PER_BAND = 7
# Probability of finding a pair exactly at the threshold; recall is higher for more similar pairs.
RECALL_AT_THRESHOLD = 0.96
# Approximate number of cells that a typical name's bands map to; only used to choose the total cell count.
_CELLS_PER_TEXT = 10


def _compute_band_keys(
    n_bands: int,
    n_cells: int,
    frequencies: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text and ``cell``, with the band ``keys`` assigned to that cell.

    Texts that collide in a band have the same minimum trigram under each of its hash functions. The rarest of those
    trigrams determines the cell, so many of a text's bands are shuffled in a single row.
    """
    multipliers = (
        np.random.default_rng(0).integers(
            0, 2**64, (n_bands, HASHES_PER_BAND), np.uint64
        )
        | 1
    )
    for batch in batches:
        hashes, sizes = (
            batch["terms"].flatten().to_numpy().view(np.uint64),
            batch["terms"].value_lengths().to_numpy(),
        )
        starts, (keys, cells) = np.cumsum(sizes) - sizes, np.zeros(
            (2, len(batch), n_bands), np.uint64
        )
        for band, band_multipliers in enumerate(multipliers):
            min_hashes = np.stack(
                [
                    np.minimum.reduceat(hashes * multiplier, starts)
                    for multiplier in band_multipliers
                ]
            )
            terms = min_hashes * np.array(
                [[pow(int(multiplier), -1, 2**64)] for multiplier in band_multipliers],
                np.uint64,
            )
            rarest = terms[
                frequencies[hashes_to_slots(terms)].argmin(axis=0),
                np.arange(len(batch)),
            ]
            keys[:, band], cells[:, band] = min_hashes.sum(axis=0), rarest % n_cells
        text_cell_ids = (
            np.arange(len(batch))[:, None] * n_cells + cells.view(np.int64)
        ).ravel()
        order = np.argsort(text_cell_ids)
        run_starts, _ = find_runs(text_cell_ids[order])
        text_idx, cell = np.divmod(text_cell_ids[order][run_starts], n_cells)
        key_lists = pa.ListArray.from_arrays(
            np.append(run_starts, len(order)), keys.ravel()[order].view(np.int64)
        )
        members = {name: batch[name].take(text_idx) for name in ("row", "family")}
        yield pa.record_batch(members | {"cell": cell, "keys": key_lists})


def build_band_members(
    df: DataFrame, column: str, threshold: float
) -> tuple[DataFrame, np.ndarray]:
    """Assign distinct texts to cells, returning ``(row, family, cell, keys)`` rows and the trigram frequencies."""
    terms = F.transform(trigrams("text"), lambda term: F.xxhash64(term)).alias("terms")
    distinct_texts = ensure_parallelism(
        df.select(F.col(column).alias("text")).dropna().distinct()
    )
    texts_with_ids = distinct_texts.select(
        F.struct("text").alias("row"),
        F.monotonically_increasing_id().alias("family"),
        terms,
    )
    texts, n_texts = materialize_and_count(texts_with_ids)
    slot = F.shiftrightunsigned("term", 64 - SLOT_BITS).alias("slot")
    frequencies = text_cells.collect_frequencies(
        texts.select(F.explode("terms").alias("term")).groupBy(slot).count()
    )

    collision_prob = min(threshold**HASHES_PER_BAND, RECALL_AT_THRESHOLD)
    n_bands = math.ceil(
        math.log(1 - RECALL_AT_THRESHOLD) / math.log(1 - collision_prob)
    )
    assign_cells = partial(
        _compute_band_keys,
        n_bands,
        n_texts * _CELLS_PER_TEXT // text_cells.TEXTS_PER_CELL + 1,
        frequencies,
    )
    schema = "row STRUCT<text: STRING>, family BIGINT, cell BIGINT, keys ARRAY<BIGINT>"
    return (
        texts.filter(F.size("terms") > 0).mapInArrow(assign_cells, schema),
        frequencies,
    )


def approx_similar_pairs(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Return ``(text_a, text_b, score)`` for most pairs of distinct texts with trigram similarity >= ``threshold``.

    Scores are exact. Texts with identical trigram sets collide in every band, so those pairs are never missed.
    """
    members, frequencies = build_band_members(df, column, threshold)

    def find_pairs(texts: pa.Table, text_ids: np.ndarray) -> Iterator[Pairs]:
        trigram_sets = TrigramSets(texts["padded"], frequencies)
        keys = texts["keys"].combine_chunks()
        text_idx = np.repeat(np.arange(len(texts)), keys.value_lengths().to_numpy())
        for a, b in trigram_sets.candidates(
            text_idx, keys.flatten().to_numpy(), text_ids, threshold
        ):
            scores = trigram_sets.scores(a, b)[0]
            yield a[scores >= threshold], b[scores >= threshold], scores[
                scores >= threshold
            ]

    ordered_pair = (
        "least(a.text, b.text) AS text_a",
        "greatest(a.text, b.text) AS text_b",
    )
    return (
        text_cells.pairs_in_cells(members, find_pairs)
        .selectExpr(*ordered_pair, "score")
        .distinct()
    )
