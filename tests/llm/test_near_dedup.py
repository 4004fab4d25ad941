import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmario.llm import near_dedup
from firmario.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from firmario.llm.queries import near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.support import (
    documents,
    replace_words,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    min_id,
    words_of,
)
from tests.support import read_rows


def brute_force_dedup(rows, threshold_pct):
    doc_words = [words_of(row[1]) for row in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}
        for words in doc_words
    ]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    group_ids = [
        min_id(rows[member][0] for member in group)
        for group in find_connected_components(len(rows), edges)
    ]
    return [
        (row[0], len(doc_shingles), group_id, row[0] == group_id)
        for row, doc_shingles, group_id in zip(rows, shingles, group_ids)
    ]


def make_corpus():
    """Build clusters near the similarity threshold, a transitive chain, and pairs on either side of the threshold."""
    rng, texts = random.Random(1), []
    for cluster_id in range(4):
        members = [generate_text(cluster_id, 150)]
        for copy_index in range(60):
            members.append(
                replace_words(
                    rng.choice(members),
                    rng.sample(range(150), copy_index % 4),
                    copy_index % 2,
                )
            )
        texts += members[1:]
    texts += [
        replace_words(generate_text("chain", 300), range(0, 10 * step, 10))
        for step in range(0, 30, 3)
    ]
    for n_shared in (85, 84, 80, 79):
        words = [f"w{n_shared}x{i}" for i in range(104)]
        texts += [" ".join(words), " ".join(words[: n_shared + 4])]
    rng.shuffle(texts)
    return [
        *enumerate(texts + ["a b c", "A\tb  c", "a b", "again " * 7]),
        (None, texts[0]),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "rule", [MinHashConfig(85, block_load=12_000), MinHashConfig()]
)
def test_clusters_match_brute_force(spark, as_if_large, rule):
    assert_same_rows(
        find_near_duplicates(documents(spark, make_corpus()), rule),
        brute_force_dedup(make_corpus(), rule.percent),
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    assert_same_rows(near_duplicates(spark, data_dir), brute_force_dedup(rows, 85))


def test_keeps_one_row_per_cluster(spark):
    docs = documents(spark, make_corpus())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        row[:2]
        for row, decision in zip(make_corpus(), brute_force_dedup(make_corpus(), 80))
        if decision[3]
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_links = near_dedup._links

    def links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    cluster_df = spark.range(10_000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit(generate_text(1, 100)), "id").alias("text"),
    )
    assert find_near_duplicates(cluster_df).groupBy(
        "component_id"
    ).count().collect() == [(0, 10_000)]
    assert sum(tile_row_counts) < 11_000


def test_collision_threshold_bounds_false_negative_rate():
    config = MinHashConfig(85, miss_chance=1e-3)
    collisions = np.random.default_rng(1).binomial(config.n_hashes, 0.85, 1_000_000)
    assert (
        (collisions < config.min_collisions).mean()
        <= 1e-3
        < (collisions <= config.min_collisions).mean()
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
