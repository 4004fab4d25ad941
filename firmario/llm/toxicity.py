"""Toxicity scoring by the length-normalised log-likelihood ratio of toxic and non-toxic Kneser-Ney models.

Most n-grams are too rare, or too evenly distributed, for their class counts to differ significantly, and their
combined noise would outweigh the few informative ones. They are therefore mapped to a single high-frequency
token. Only discriminative unigrams, and the words of discriminative bigrams, are counted separately.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.llm.arrays import (
    GOLDEN_RATIO_64,
    WHITE_SPACE,
    mix64,
    find_runs,
    split_words,
    iter_text_blocks,
)
from firmario.llm.corpus import prepare_for_python, select_texts
from firmario.llm.kneser_ney import CLASSES, with_probabilities
from firmario.llm.lookups import (
    ShardedTable,
    map_with_lookups,
    probe_exactly,
    store_exactly,
)
from firmario.llm.shards import BYTES_PER_WORD, count_hashes, estimate_shard_count
from firmario.operators.frames import union_all
from firmario.operators.joins import skew_join
from firmario.workspace import materialize

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_SHARED_TOKEN = 0
# An occurrence is packed into one integer: the n-gram hash, a label bit, then hash bits of the preceding word.
_CONTEXT_BITS = 14
_EXPRESSION_MASK = ~np.uint64((2 << _CONTEXT_BITS) - 1)
_PHRASE_FLAG = np.uint64(2 << _CONTEXT_BITS)
# Pseudo-count added to the text length when normalising ratios, so that one word cannot dominate a short text.
_NEUTRAL_WORDS = 20
# Ratios are binned and clipped to bound the size of the calibration input.
_RATIO_STEP, _MAX_RATIO = 0.001, 10
_BAGS_SCHEMA = (
    "doc_id BIGINT, bigrams ARRAY<STRUCT<previous: BIGINT, word: BIGINT, n: BIGINT>>"
)


@dataclass(frozen=True)
class FeatureThresholds:
    """Feature selection thresholds: an n-gram needs a lift of ``min_lift`` and a G-statistic of ``min_g`` per word."""

    min_lift: float = 4.0
    min_g: float = 12.0

    def telling(
        self, occurrences: np.ndarray, counts: np.ndarray, toxic_fraction: float
    ) -> np.ndarray:
        """Select the n-grams that indicate toxicity from sorted, distinct packed occurrences.

        The G-test counts distinct preceding words, as Kneser-Ney does, so duplicate texts add no evidence.
        """
        starts, n_contexts = find_runs(occurrences & _EXPRESSION_MASK)
        is_toxic = (occurrences >> _CONTEXT_BITS & 1).view(np.int64)
        toxic_contexts = np.add.reduceat(is_toxic, starts)
        observed = np.stack([n_contexts - toxic_contexts, toxic_contexts])
        priors = np.array([[1 - toxic_fraction], [toxic_fraction]])
        g = 2 * (
            observed * np.log(np.maximum(observed, 1) / (priors * n_contexts))
        ).sum(axis=0)
        non_toxic, toxic = (
            np.add.reduceat(np.stack([1 - is_toxic, is_toxic]) * counts, starts, axis=1)
            / priors
        )
        ngrams = occurrences[starts] & _EXPRESSION_MASK
        is_significant = g >= self.min_g * np.where(ngrams & _PHRASE_FLAG, 2, 1)
        return ngrams[
            is_significant
            & (toxic >= self.min_lift * non_toxic)
            & (toxic_contexts > toxic_fraction * n_contexts)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-grams, per-class bigram counts, and coefficients that calibrate a ratio to log odds."""

    expressions: ShardedTable
    counts: DataFrame
    slope: float
    intercept: float


def _lag_within_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous word's value for each word, or 0 for the first word of a text."""
    shifted = np.concatenate([np.zeros(1, values.dtype), values])
    shifted[offsets] = 0
    return shifted[:-1]


def _expression_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash, the hash of the bigram ending at each word, and each text's word offsets."""
    hashes, offsets, _, _ = split_words(pc.utf8_lower(texts), _SEPARATORS)
    bigram_hashes = mix64(_lag_within_text(hashes, offsets) * GOLDEN_RATIO_64 + hashes)
    return (
        hashes & _EXPRESSION_MASK & ~_PHRASE_FLAG,
        bigram_hashes & _EXPRESSION_MASK | _PHRASE_FLAG,
        offsets,
    )


def _first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the first occurrence of each n-gram in each text, packed with its label and context."""
    for block in iter_text_blocks(batches):
        word_hashes, bigram_hashes, offsets = _expression_hashes(block["text"])
        doc_idx = np.repeat(np.arange(len(block)), np.diff(offsets))
        labels = block["toxic"].to_numpy().astype(np.uint64)[doc_idx] << _CONTEXT_BITS
        context = word_hashes
        for ngrams in (word_hashes, bigram_hashes):
            context = _lag_within_text(context, offsets)
            _, first_idx = np.unique(
                ngrams + doc_idx.view(np.uint64) * GOLDEN_RATIO_64, return_index=True
            )
            yield (ngrams | labels | context >> (64 - _CONTEXT_BITS))[first_idx]


def _bag_of_bigrams(
    block: pa.RecordBatch,
) -> tuple[list[np.ndarray], Callable[..., pa.RecordBatch]]:
    word_hashes, bigram_hashes, offsets = _expression_hashes(block["text"])

    def build_batch(is_selected: np.ndarray) -> pa.RecordBatch:
        word_mask, bigram_mask = np.split(is_selected.astype(bool), 2)
        bigram_mask &= (
            ~word_mask
            & ~_lag_within_text(word_mask, offsets)
            & _lag_within_text(np.ones_like(word_mask), offsets)
        )
        tokens = np.where(
            word_mask | bigram_mask | np.roll(bigram_mask, -1),
            word_hashes.view(np.int64),
            _SHARED_TOKEN,
        )
        doc_idx = np.repeat(np.arange(len(block)), np.diff(offsets))
        occurrences = pa.table(
            {
                "owner": doc_idx,
                "previous": _lag_within_text(tokens, offsets),
                "word": tokens,
            }
        )
        counts = (
            occurrences.group_by(occurrences.column_names, use_threads=False)
            .aggregate([([], "count_all")])
            .sort_by("owner")
        )
        doc_idx, *fields = (column.to_numpy() for column in counts.columns)
        bigrams = pa.StructArray.from_arrays(fields, ["previous", "word", "n"])
        bags = pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(block) + 1)), bigrams
        )
        return pa.record_batch({"doc_id": block["doc_id"], "bigrams": bags})

    return [np.concatenate([word_hashes, bigram_hashes])], build_batch


def _build_bigram_bags(texts: DataFrame, selected_ngrams: ShardedTable) -> DataFrame:
    bags = map_with_lookups(
        prepare_for_python(texts), [selected_ngrams], _bag_of_bigrams, _BAGS_SCHEMA
    )
    return materialize(bags.withColumn("row_id", F.monotonically_increasing_id()))


def _log_likelihood_ratios(bags: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each bag's ``doc_id`` and ``log_ratio``, the toxic minus the non-toxic log-likelihood per word."""
    bigrams = bags.select("row_id", F.inline("bigrams"))
    probabilities = materialize(
        with_probabilities(bigrams.select("previous", "word").distinct(), counts)
    )
    ratio = F.sum(F.col("n") * F.log(F.col("toxic") / F.col("ordinary"))) / (
        F.sum("n") + _NEUTRAL_WORDS
    )
    ratios = (
        skew_join(bigrams, probabilities, ["previous", "word"])
        .groupBy("row_id")
        .agg(F.round(ratio, 9).alias("log_ratio"))
    )
    return (
        bags.select("row_id", "doc_id")
        .join(ratios, "row_id", "left")
        .fillna(0.0, "log_ratio")
        .drop("row_id")
    )


def fit_log_odds(
    ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on smoothed labels, using Newton's method with step halving."""
    n_toxic = weights[labels == 1].sum()
    n_non_toxic = weights[labels == 0].sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
    )
    inputs, coefs = np.stack([ratios, np.ones_like(ratios)]), np.array(
        [0, np.log((n_toxic + 1) / (n_non_toxic + 2))]
    )

    def loss(candidate: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, candidate @ inputs) - targets * (candidate @ inputs)
        )

    for _ in range(100):
        probabilities = (1 + np.tanh(coefs @ inputs / 2)) / 2
        hessian = inputs * (
            weights * probabilities * (1 - probabilities)
        ) @ inputs.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs @ (weights * (targets - probabilities)))
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])


def _sample_labels(labels: DataFrame, max_per_class: int) -> DataFrame:
    """Deduplicate labels by id, then sample the ``max_per_class`` ids with the smallest hashes from each class."""
    binary_labels = labels.select(
        F.col("doc_id").cast("long"),
        (F.col("toxic").cast("int") > 0).cast("int").alias("toxic"),
    )
    deduplicated = materialize(
        binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    class_sizes = dict(deduplicated.groupBy("toxic").count().collect())
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52))
    # Downsample to about twice the limit first, so the sort stays small regardless of the number of labels.
    samples = [
        deduplicated.filter(
            (F.col("toxic") == label)
            & (id_hash / (1 << 52) * class_sizes.get(label, 0) <= 2 * max_per_class)
        )
        for label in (0, 1)
    ]
    return materialize(
        union_all(sample.orderBy(id_hash).limit(max_per_class) for sample in samples)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 50_000,
    thresholds: FeatureThresholds = FeatureThresholds(),
) -> ToxicityModel:
    """Train on the documents labelled in ``labels`` (``doc_id, toxic``), using at most ``max_per_class`` ids per class.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. If either class has no
    examples, all texts get the same score.
    """
    sample = F.broadcast(_sample_labels(labels, max_per_class))
    examples = select_texts(docs).join(sample, "doc_id")
    n_bytes = dict(
        examples.groupBy("toxic").agg(F.sum(F.octet_length("text"))).collect()
    )
    toxic_fraction = (n_bytes.get(1, 0) + 1) / (sum(n_bytes.values()) + 2)

    def serialize_selected_ngrams(occurrences: np.ndarray, counts: np.ndarray) -> bytes:
        selected = thresholds.telling(occurrences, counts, toxic_fraction)
        return store_exactly(selected, np.ones_like(selected))

    n_shards = estimate_shard_count(sum(n_bytes.values()) / BYTES_PER_WORD)
    shards = count_hashes(
        prepare_for_python(examples),
        _first_occurrences,
        n_shards,
        serialize_selected_ngrams,
    )
    selected_ngrams = ShardedTable(shards, n_shards, probe_exactly)
    bags = _build_bigram_bags(examples.drop("toxic"), selected_ngrams)
    bigrams = bags.join(sample, "doc_id").select(
        F.col("toxic").alias("label"), F.inline("bigrams")
    )
    class_sums = [
        F.sum(F.col("n") * (F.col("label") == i).cast("int")).alias(name)
        for i, name in enumerate(CLASSES)
    ]
    counts = materialize(bigrams.groupBy("previous", "word").agg(*class_sums))

    ratio_bin = F.round(
        F.least(F.greatest("log_ratio", F.lit(-_MAX_RATIO)), F.lit(_MAX_RATIO))
        / _RATIO_STEP
    )
    histogram = (
        _log_likelihood_ratios(bags, counts)
        .join(sample, "doc_id")
        .groupBy(ratio_bin * _RATIO_STEP, "toxic")
        .count()
        .collect()
    )
    return ToxicityModel(
        selected_ngrams,
        counts,
        *fit_log_odds(*np.array(sorted(histogram), float).reshape(-1, 3).T),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``predicted`` (1 if score >= 0.5) and ``log_ratio`` for each row.

    Scoring uses only the text, lowercased and tokenised on whitespace and punctuation. Null texts and texts without
    words get a ratio of 0. Duplicate rows are scored individually.
    """
    score = (1 + F.tanh((model.slope * F.col("log_ratio") + model.intercept) / 2)) / 2
    ratios = _log_likelihood_ratios(
        _build_bigram_bags(select_texts(docs), model.expressions), model.counts
    )
    return ratios.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "log_ratio",
    )
