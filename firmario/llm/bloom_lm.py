"""An n-gram language model stored in a log-frequency Bloom filter (based on Talbot and Osborne, 2007).

Counts are quantised on a geometric scale. An n-gram at level j is inserted j times, once per level. Probing
successive levels until the first miss recovers the quantised count, which false positives can only increase.

Each text is tokenized into ASCII-lowercased words followed by an end token. Null text is treated as empty, and
tokens are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    ranges,
    split_words,
    iter_text_blocks,
)
from firmario.llm.corpus import prepare_for_python, select_texts
from firmario.llm.lookups import (
    ShardedTable,
    map_with_lookups,
    probe_exactly,
    store_exactly,
)
from firmario.llm.shards import BYTES_PER_WORD, count_hashes, estimate_shard_count

_END_TOKEN = np.uint64(1)
_N_HASH_FUNCTIONS = 5
_PSEUDO_COUNT = 0.1
# Estimated fraction of a task's n-grams that are distinct; used only to choose the shard count.
_DISTINCT_FRACTION = 0.2
# Maximum interpolation weight of an order relative to lower orders, and the context count that yields half of it.
_MAX_TRUST, _HALF_TRUST_COUNT = 0.5, 20
_SCORES_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
)


class LogFrequencyFilter:
    """Bloom filter encoding of counts. ``steps`` holds each level's minimum count, about ``base`` times the previous."""

    def __init__(self, base: float = 1.5, bits_per_entry: int = 14) -> None:
        self.steps = np.array(
            sorted({np.ceil(base**power) for power in range(int(55 / np.log2(base)))}),
            np.int64,
        )
        self.bits_per_entry = bits_per_entry
        self._middles = np.concatenate(
            [[0], (self.steps[:-1] + self.steps[1:] - 1) // 2]
        )

    @staticmethod
    def _locate(
        hashes: np.ndarray, levels: np.ndarray, n_cells: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cell indices and bit masks. Each entry uses one 64-bit cell, so a probe is one memory access."""
        mixed = mix64((hashes + levels.view(np.uint64)) * GOLDEN_RATIO_64)
        masks = np.zeros_like(mixed)
        for hash_idx in range(_N_HASH_FUNCTIONS):
            masks |= np.uint64(1) << ((mixed >> 6 * hash_idx) & 63)
        return (((mixed >> 32) * np.uint64(n_cells)) >> 32).view(np.int64), masks

    def store(self, hashes: np.ndarray, counts: np.ndarray) -> bytes:
        """Build and serialize a filter sized for the given hashes and counts."""
        n_levels = np.searchsorted(self.steps, counts, "right")
        cells = np.zeros(int(n_levels.sum()) * self.bits_per_entry // 64 + 1, np.uint64)
        entries = np.repeat(hashes, n_levels), ranges(np.zeros_like(n_levels), n_levels)
        np.bitwise_or.at(cells, *self._locate(*entries, len(cells)))
        return cells.tobytes()

    def probe(self, data: bytes, hashes: np.ndarray) -> np.ndarray:
        """Estimate each hash's count as the midpoint of the last level before a miss, or 0 if the first misses.

        Few hashes reach the higher levels, so the number of levels probed doubles with each iteration.
        """
        cells = np.frombuffer(data or bytes(8), np.uint64)
        n_levels = np.zeros(len(hashes), np.int64)
        active_idx = np.arange(len(hashes))
        levels = np.arange(1)
        while len(active_idx) and levels[0] < len(self._middles):
            cell_idx, masks = self._locate(
                hashes[active_idx], levels[:, None], len(cells)
            )
            n_matched = np.where(
                cells[cell_idx] & masks == masks, levels[-1] + 1, levels[:, None]
            ).min(axis=0)
            n_levels[active_idx] = n_matched
            active_idx = active_idx[n_matched > levels[-1]]
            levels = np.arange(levels[-1] + 1, 2 * levels[-1] + 3)
        return self._middles.take(n_levels, mode="clip")


@dataclass(frozen=True)
class LanguageModel:
    """A Bloom filter of all n-grams up to ``order``, plus exact token counts for the unigram baseline."""

    ngrams: ShardedTable
    tokens: ShardedTable
    order: int
    n_documents: int
    n_tokens: int
    n_distinct_tokens: int


def _ngram_hashes(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the left-padded n-grams ending at each token, one row per n, and each text's start index."""
    words = split_words(texts)
    starts = words.bounds[:-1] + np.arange(len(texts))
    ngrams = [np.insert(words.hashes, words.bounds[1:], _END_TOKEN)]
    for n in range(2, order + 1):
        contexts = np.roll(ngrams[-1], 1)
        contexts[starts] = n
        ngrams.append(mix64(contexts * GOLDEN_RATIO_64 + ngrams[0]))
    return np.stack(ngrams), starts


def _iter_ngram_hashes(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    return (
        _ngram_hashes(block["text"], order)[0].ravel()
        for block in iter_text_blocks(batches)
    )


def train_language_model(
    docs: DataFrame, order: int = 2, storage: LogFrequencyFilter = LogFrequencyFilter()
) -> LanguageModel:
    """Train a model by counting the n-grams in every row, including duplicates; filter size grows with the corpus."""
    texts = select_texts(docs).select("text")
    n_documents, n_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    n_shards = estimate_shard_count(
        order * (n_documents + (n_bytes or 0) / BYTES_PER_WORD) * _DISTINCT_FRACTION
    )
    ngrams = count_hashes(
        prepare_for_python(texts),
        partial(_iter_ngram_hashes, order),
        n_shards,
        storage.store,
    )
    tokens = count_hashes(
        prepare_for_python(texts),
        partial(_iter_ngram_hashes, 1),
        n_shards,
        store_exactly,
    )
    n_tokens, n_distinct = tokens.agg(F.sum("total"), F.sum("n_distinct")).first()
    tables = ShardedTable(ngrams, n_shards, storage.probe), ShardedTable(
        tokens, n_shards, probe_exactly
    )
    return LanguageModel(*tables, order, n_documents, n_tokens or 0, n_distinct or 0)


def _interpolate(
    counts: np.ndarray, starts: np.ndarray, n_documents: int, smoothed_total: float
) -> np.ndarray:
    """Compute token probabilities by interpolating relative frequencies across orders, weighted by context count."""
    probability = (counts[0] + _PSEUDO_COUNT) / smoothed_total
    ngram_counts = counts[0]
    for higher_order_counts in counts[1:]:
        context_counts = np.roll(ngram_counts, 1)
        context_counts[starts] = n_documents
        # An n-gram cannot be more frequent than its prefix or suffix; clipping corrects many filter overestimates.
        ngram_counts = np.minimum(
            higher_order_counts, np.minimum(ngram_counts, context_counts)
        )
        weight = _MAX_TRUST * context_counts / (context_counts + _HALF_TRUST_COUNT)
        probability = (
            weight * ngram_counts / np.maximum(context_counts, 1)
            + (1 - weight) * probability
        )
    return probability


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` per row; scores are the text's log10 probability.

    ``score`` uses the Bloom filter model and ``base_score`` uses exact unigram counts with add-0.1 smoothing.
    ``n_known`` counts the tokens seen in training. An empty text contains only the end token. A model trained on
    an empty corpus scores every document 0.
    """
    order = model.order
    n_documents = model.n_documents
    smoothed_total = model.n_tokens + _PSEUDO_COUNT * (model.n_distinct_tokens + 1)

    def prepare_lookups(
        block: pa.RecordBatch,
    ) -> tuple[list[np.ndarray], Callable[..., pa.RecordBatch]]:
        hashes, starts = _ngram_hashes(block["text"], order)

        def compute_scores(quantised: np.ndarray, exact: np.ndarray) -> pa.RecordBatch:
            token_metrics = {
                "n_tokens": np.ones_like(exact),
                "n_known": np.minimum(exact, 1),
                "base_score": np.log10((exact + _PSEUDO_COUNT) / smoothed_total),
                "score": np.log10(
                    _interpolate(
                        quantised.reshape(order, -1),
                        starts,
                        n_documents,
                        smoothed_total,
                    )
                ),
            }
            doc_metrics = {
                name: np.add.reduceat(values, starts)
                for name, values in token_metrics.items()
            }
            return pa.record_batch({"doc_id": block["doc_id"], **doc_metrics})

        return [hashes.ravel(), hashes[0]], compute_scores

    return map_with_lookups(
        prepare_for_python(select_texts(docs)),
        [model.ngrams, model.tokens],
        prepare_lookups,
        _SCORES_SCHEMA,
    )
