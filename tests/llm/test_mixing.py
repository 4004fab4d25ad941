import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from firmario.llm.mixing import MixConfig, allocate_copies, mix_documents
from firmario.llm.queries import MIX_CONFIG
from tests.comparison import assert_same_rows
from tests.llm.support import documents, make_edge_case_rows, words_of
from tests.support import LARGE_INPUT_CONF, settings


def make_corpus():
    rng = random.Random(3)
    sources = rng.choices(["hot", "B", "a", "é", "", None], [10, 1, 3, 3, 2, 1], k=3000)
    rows = [
        (i, "w " * rng.randint(0, 300), "en", source)
        for i, source in enumerate(sources)
    ]
    return rows + make_edge_case_rows() + [(8000, "", "en", "wordless")]


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        remaining_budget = budget - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rows, sizes = make_corpus(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    targets = reference_targets(sizes)
    result = allocate_copies(documents(spark, rows), MIX_CONFIG).collect()
    expected = [
        (i, len(words_of(text)), sizes[source], float(targets[source]))
        for i, text, _, source in rows
    ]
    assert_same_rows([row[:4] for row in result], expected)
    by_source = defaultdict(list)
    for row in result:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )

    with settings(spark, LARGE_INPUT_CONF):
        docs = documents(spark, rows[::-1]).repartition(5)
        mixed_df = mix_documents(docs, MIX_CONFIG)
        assert mixed_df.schema.simpleString() == docs.schema.simpleString()
        assert_same_rows(
            mixed_df.select("doc_id"),
            [(row.doc_id,) for row in result for _ in range(row.copies)],
        )


def test_sampling_follows_inclusion_odds(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', 'a b') AS text", "'s' AS source"
    )
    config = MixConfig({"s": 1}, budget=0.5, inclusion_odds=lambda size: F.pow(4, size))
    sampling_rates = dict(
        allocate_copies(docs, config).groupBy("size").agg(F.avg("copies")).collect()
    )
    short_odds, long_odds = (
        sampling_rates[size] / (1 - sampling_rates[size]) for size in (1, 2)
    )
    assert long_odds / short_odds == pytest.approx(4, rel=0.1)
    assert (
        not allocate_copies(docs, replace(config, seed=1))
        .exceptAll(allocate_copies(docs, config))
        .isEmpty()
    )


def test_explicit_weights_exclude_unlisted_sources(spark):
    docs = documents(
        spark,
        [
            (1, "a b", "en", "named"),
            (2, "c d", "en", None),
            (3, "e f", "en", "unnamed"),
        ],
    )
    allocated_df = allocate_copies(docs, MixConfig({"named": 2, None: 1}))
    assert_same_rows(allocated_df.select("doc_id", "copies"), [(1, 2), (2, 1), (3, 0)])


def test_empty_input_returns_empty_mix(spark):
    assert allocate_copies(documents(spark, []), MIX_CONFIG).isEmpty()
