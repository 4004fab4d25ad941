"""Language identification by mixture inference (after Lui, Lau and Baldwin, 2014).

Each language is a byte n-gram model of its words, and each document is a word-level mixture of languages.
Expectation-maximisation estimates the mixture weights, and a penalised likelihood selects the number of languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmario.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    find_runs,
    iter_text_blocks,
    utf8_bytes,
)
from firmario.llm.corpus import prepare_for_python, text_or_empty, select_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 4096
# Size limit for the count matrix across all languages; with many languages, each gets fewer hash buckets.
MAX_MODEL_CELLS = 1 << 23
_MAX_BUCKETS = 1 << 19
_ORDER = 4
_BACKOFF_WEIGHT = 10
# Floor on a word's relative likelihood under a language, since any text may contain names and loanwords.
_LOANWORD_ODDS = 1e-3
_EM_STEPS = 8
# Block size that a task processes at a time, measured as text bytes times number of languages.
_BLOCK_CELLS = 12 << 20
_TRAINING_BLOCK_BYTES = 4 << 20
_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashed byte n-gram counts, one row for each language."""

    languages: list[str]
    counts: np.ndarray


def _extract_vocabulary(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalised, space-padded vocabulary, and the text index and word id of each token with a letter."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    letters = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\p{L}\p{M}]+", " "
    )
    normalized = pc.ascii_trim_whitespace(letters).dictionary_encode()
    word_ids = normalized.indices.to_numpy()[encoded.indices.to_numpy()]
    has_letter = pc.match_substring_regex(normalized.dictionary, _LETTER).to_numpy(
        zero_copy_only=False
    )[word_ids]
    vocab = pc.binary_join_element_wise(
        "", normalized.dictionary.cast(pa.string()), "", " "
    )
    return (
        vocab,
        pc.list_parent_indices(tokens).to_numpy()[has_letter],
        word_ids[has_letter],
    )


def _ngram_buckets(
    data: np.ndarray, word_starts: np.ndarray, n_buckets: int
) -> Iterator[np.ndarray]:
    """Yield the hash bucket of the n-gram ending at each byte, for n = 1 to ``_ORDER``. N-grams never span words."""
    hashes = np.zeros(len(data), np.uint64)
    for n in range(1, _ORDER + 1):
        hashes = np.roll(hashes, 1)
        hashes[word_starts] = n
        hashes = mix64(hashes * GOLDEN_RATIO_64 + data)
        yield (((hashes >> 32) * np.uint64(n_buckets)) >> 32).view(np.int64)


def train_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train n-gram profiles on rows with a non-null ``lang``. Languages whose texts have no letters are omitted."""
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty()).dropna(
        subset="lang"
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has over {MAX_LANGUAGES} values, so it cannot be naming languages"
        )
    n_buckets = min(_MAX_BUCKETS, MAX_MODEL_CELLS // max(1, len(languages)))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), n_buckets))
        for block in iter_text_blocks(batches, _TRAINING_BLOCK_BYTES):
            for language in block["lang"].unique().to_pylist():
                vocab, _, word_ids = _extract_vocabulary(
                    block["text"].filter(pc.equal(block["lang"], language))
                )
                data, offsets = utf8_bytes(vocab)
                weights = np.repeat(
                    np.bincount(word_ids, minlength=len(vocab)), np.diff(offsets)
                )
                for buckets in _ngram_buckets(data, offsets[:-1], n_buckets):
                    counts[languages.index(language)] += np.bincount(
                        buckets, weights, n_buckets
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partial_counts = prepare_for_python(labelled).mapInArrow(
        count_ngrams, "cell BIGINT, n DOUBLE"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), n_buckets), np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    return LanguageProfiles(
        [languages[index] for index in nonempty_rows], counts[nonempty_rows]
    )


def _word_likelihoods(counts: np.ndarray, vocab: pa.Array) -> np.ndarray:
    """Return each word's likelihood under each language, relative to the word's most likely language."""
    data, offsets = utf8_bytes(vocab)
    ngrams = list(_ngram_buckets(data, offsets[:-1], counts.shape[1]))
    log_probs = np.empty((len(counts), len(vocab)), np.float32)
    for language, profile in enumerate(counts):
        context_count = profile.sum() / _ORDER
        prob = np.float32(1 / 256)
        for buckets in ngrams:
            ngram_count = profile[buckets]
            prob = (np.minimum(ngram_count, context_count) + _BACKOFF_WEIGHT * prob) / (
                context_count + _BACKOFF_WEIGHT
            )
            context_count = np.roll(ngram_count, 1)
        prob[offsets[:-1]] = 1
        log_probs[language] = np.add.reduceat(
            np.log(prob + np.finfo(np.float32).tiny), offsets[:-1]
        )
    return np.exp(log_probs - log_probs.max(axis=0)) + np.float32(_LOANWORD_ODDS)


def select_mixtures(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    n_distinct: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return language shares of shape (languages, documents) and each document's confidence in its selected languages.

    ``likelihoods``, of shape (languages, words), and ``word_counts`` describe each document's distinct words,
    concatenated in document order. Languages are added greedily by descending share in the full mixture. Each must
    improve the log-likelihood by ``penalty`` plus half the log of the document's word count.
    """
    starts = np.cumsum(n_distinct) - n_distinct
    n_words = np.add.reduceat(word_counts, starts)

    def mix_likelihoods(shares: np.ndarray) -> np.ndarray:
        return (np.repeat(shares, n_distinct, axis=1) * likelihoods).sum(axis=0)

    def run_em(shares: np.ndarray, n_steps: int) -> np.ndarray:
        for _ in range(n_steps):
            shares = (
                shares
                * np.add.reduceat(
                    likelihoods * (word_counts / mix_likelihoods(shares)),
                    starts,
                    axis=1,
                )
                / n_words
            )
        return shares

    def log_likelihood(word_likelihoods: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.log(word_likelihoods) * word_counts, starts, axis=-1, dtype=np.float64
        )

    full_mixture = run_em(
        np.ones((len(likelihoods), len(starts)), np.float32), _EM_STEPS
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    best_shares = np.zeros_like(full_mixture)
    best_score = np.full(len(starts), -np.inf)
    for n_components in range(1, len(likelihoods) + 1):
        shares = run_em(
            full_mixture * (ranks < n_components),
            1 if n_components == 1 else _EM_STEPS // 2,
        )
        score = log_likelihood(mix_likelihoods(shares)) - n_components * (
            penalty + np.log(n_words) / 2
        )
        is_better = (score > best_score) & (
            np.count_nonzero(best_shares, axis=0) == n_components - 1
        )
        if not is_better.any():
            break
        best_shares[:, is_better], best_score[is_better] = (
            shares[:, is_better],
            score[is_better],
        )
    monolingual_log_likelihoods = log_likelihood(likelihoods)
    posterior = np.exp(
        monolingual_log_likelihoods - monolingual_log_likelihoods.max(axis=0)
    )
    return best_shares, (posterior * (best_shares > 0)).sum(axis=0) / posterior.sum(
        axis=0
    )


def _predict(
    texts: pa.Array, languages: list[str], counts: np.ndarray, penalty: float
) -> list[tuple]:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    vocab, doc_indices, word_ids = _extract_vocabulary(texts)
    if not len(word_ids) or not languages:
        return predictions
    pairs, word_counts = np.unique(doc_indices << 32 | word_ids, return_counts=True)
    starts, n_distinct = find_runs(pairs >> 32)
    likelihoods = _word_likelihoods(counts, vocab).take(pairs & 0xFFFFFFFF, axis=1)
    shares, confidences = select_mixtures(
        likelihoods, word_counts.astype(np.float32), n_distinct, penalty
    )
    for row, doc_shares, confidence in zip(
        pairs[starts] >> 32, shares.T.tolist(), confidences.tolist(), strict=True
    ):
        detected = [
            (name, min(1.0, round(share, 4)))
            for name, share in zip(languages, doc_shares, strict=True)
            if share
        ]
        detected.sort(key=lambda language: -language[1])
        predictions[row] = (
            detected[0][0],
            round(detected[0][1] * confidence, 4),
            detected,
        )
    return predictions


def _prediction_column(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float
) -> Column:
    languages = profiles.languages
    counts_bc = docs.sparkSession.sparkContext.broadcast(profiles.counts)
    share_type = pa.struct({"lang": pa.string(), "share": pa.float64()})
    prediction_type = pa.struct(
        {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "languages": pa.list_(share_type),
        }
    )

    def predict(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(
            [pa.record_batch({"text": texts})], _BLOCK_CELLS // max(4, len(languages))
        )
        predictions = [
            row
            for block in blocks
            for row in _predict(block["text"], languages, counts_bc.value, penalty)
        ]
        return pa.array(predictions, prediction_type)

    return F.arrow_udf(predict, _PREDICTION_SCHEMA)(text_or_empty())


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 6.0
) -> DataFrame:
    """Return each row's ``doc_id``, primary language ``lang_pred``, ``score`` and detected ``languages`` with shares.

    The score is the primary language's share of the words times the confidence in the selected languages. Predictions
    use only the text. If it is null or has no letters, or if ``profiles`` is empty, the result is ``und`` with score 0.
    Ties go to the language that sorts first.
    """
    prediction = _prediction_column(docs, profiles, penalty).alias("prediction")
    return (
        prepare_for_python(select_texts(docs))
        .select("doc_id", prediction)
        .select("doc_id", "prediction.*")
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float, penalty: float = 6.0
) -> DataFrame:
    """Keep rows that score above ``min_score``. If ``profiles`` is empty, drop only texts with no letters."""
    if not profiles.languages:
        return docs.filter(text_or_empty().rlike(_LETTER))
    return prepare_for_python(docs).filter(
        _prediction_column(docs, profiles, penalty)["score"] > min_score
    )
