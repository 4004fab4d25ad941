import math
import random
from collections import Counter

import numpy as np
import pytest

from firmario.llm import shards
from firmario.llm.bloom_lm import (
    LogFrequencyFilter,
    score_documents,
    train_language_model,
)
from firmario.llm.lookups import BROADCAST_CONFIG_KEY
from tests.comparison import assert_same_rows
from tests.llm.support import documents, make_edge_case_rows, generate_text, words_of
from tests.support import settings

END_TOKEN = " end "


def extract_ngrams(text, n):
    tokens = [" start "] * (n - 1) + words_of(text) + [END_TOKEN]
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def reference_scores(train_rows, rows, order, steps):
    counts = Counter(
        ngram
        for _, text, *_ in train_rows
        for n in range(1, order + 1)
        for ngram in extract_ngrams(text, n)
    )
    unigram_counts = {
        ngram: count for ngram, count in counts.items() if len(ngram) == 1
    }
    total = sum(unigram_counts.values()) + 0.1 * (len(unigram_counts) + 1)
    bin_indices = np.searchsorted(steps, list(counts.values()), "right")
    quantized = Counter(
        dict(
            zip(
                counts,
                ((steps[bin_indices - 1] + steps[bin_indices] - 1) // 2).tolist(),
            )
        )
    )
    for doc_id, text, *_ in rows:
        exact_counts, score = [counts[ngram] for ngram in extract_ngrams(text, 1)], 0
        for ngram in extract_ngrams(text, order):
            probability = (quantized[ngram[-1:]] + 0.1) / total
            for n in range(2, order + 1):
                context_count = (
                    len(train_rows)
                    if ngram[-2] == " start "
                    else quantized[ngram[-n:-1]]
                )
                weight = 0.5 * context_count / (context_count + 20)
                probability = (
                    weight
                    * min(context_count, quantized[ngram[-n:]])
                    / max(context_count, 1)
                    + (1 - weight) * probability
                )
            score += math.log10(probability)
        yield doc_id, len(exact_counts), sum(map(bool, exact_counts)), sum(
            math.log10((c + 0.1) / total) for c in exact_counts
        ), score


def test_filter_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(1)
    bloom_filter = LogFrequencyFilter()
    stored_keys, absent_keys = rng.integers(0, 2**64, (2, 100_000), np.uint64)
    counts = rng.zipf(1.8, len(stored_keys))
    data = bloom_filter.store(stored_keys, counts)
    ratios = bloom_filter.probe(data, stored_keys) / counts
    assert ratios.min() >= 0.8 and (ratios > 1.3).mean() < 0.01
    assert (bloom_filter.probe(data, absent_keys) > 0).mean() < 0.01
    assert (
        len(data) < 5 * len(stored_keys)
        and not bloom_filter.probe(b"", absent_keys).any()
    )


@pytest.mark.parametrize("order, broadcast_bytes", [(2, 1 << 30), (3, 0)])
def test_scores_match_reference_implementation(
    spark, monkeypatch, order, broadcast_bytes
):
    monkeypatch.setattr(shards, "ENTRIES_PER_SHARD", 30_000)
    train_rows = [(i, generate_text(i, 40)) for i in range(60)] + make_edge_case_rows()
    rows = train_rows + [
        (100, "unseen words only"),
        (101, generate_text("held out", 90)),
    ]
    bloom_filter = LogFrequencyFilter(bits_per_entry=400)
    with settings(spark, {BROADCAST_CONFIG_KEY: str(broadcast_bytes)}):
        model = train_language_model(documents(spark, train_rows), order, bloom_filter)
        actual = sorted(
            score_documents(documents(spark, rows), model).collect(),
            key=lambda row: (row[3], row[0] or 0),
        )
    expected = sorted(
        reference_scores(train_rows, rows, order, bloom_filter.steps),
        key=lambda row: (row[3], row[0] or 0),
    )
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
    assert [row.score for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-3
    )


def test_scores_depend_on_word_order_but_not_lookup_strategy(spark):
    rng = random.Random(2)
    phrases = [generate_text(i, 4) for i in range(30)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(101)]
    model = train_language_model(documents(spark, enumerate(texts[:100])))
    docs_df = documents(
        spark,
        [(0, texts[100]), (1, " ".join(rng.sample(texts[100].split(), 80))), (2, None)],
    )
    original, shuffled, _ = scores = sorted(score_documents(docs_df, model).collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.score > original.base_score > shuffled.score
    with settings(spark, {BROADCAST_CONFIG_KEY: "0"}):
        assert_same_rows(score_documents(docs_df, model), scores)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    assert score_documents(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
