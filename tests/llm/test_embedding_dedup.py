import math

import numpy as np
import pytest

from firmario.llm.embedding_dedup import SpillForestConfig, find_near_duplicate_vectors
from firmario.operators.frames import literal_frame
from tests.comparison import assert_same_rows
from tests.llm.support import find_connected_components, min_id


def embeddings(spark, rows):
    df = literal_frame(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    return df.selectExpr(
        "*",
        "'extra' AS node",
        "'extra' AS vector",
        "'extra' AS kept",
        "'extra' AS n_links",
    )


def brute_force_dedup(rows):
    edges = []
    for label, dim in {
        (label, len(vector))
        for _, vector, label in rows
        if vector and label is not None
    }:
        indices = np.array(
            [
                i
                for i, row in enumerate(rows)
                if row[2] == label and len(row[1] or []) == dim
            ]
        )
        vectors = np.array([rows[i][1] for i in indices], np.float32).astype(float)
        with np.errstate(invalid="ignore"):
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            edges += indices[
                np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1))
            ].tolist()
    degrees = np.bincount(np.ravel(edges).astype(int), minlength=len(rows)).tolist()
    component_ids = [
        min_id(rows[node][0] for node in component)
        for component in find_connected_components(len(rows), edges)
    ]
    return [
        (row[0], degree, component_id, row[0] == component_id)
        for row, degree, component_id in zip(rows, degrees, component_ids)
    ]


def generate_clustered_embeddings(n_clusters, cluster_size, noise, seed):
    rng = np.random.default_rng(seed)
    centroids = np.repeat(rng.standard_normal((n_clusters, 32)), cluster_size, axis=0)
    return (centroids + noise * rng.standard_normal(centroids.shape)).tolist()


def test_near_duplicates_match_brute_force(spark, as_if_large):
    vectors = (
        generate_clustered_embeddings(60, 4, 0.14, 1)
        + generate_clustered_embeddings(1, 300, 0.03, 2)
        + generate_clustered_embeddings(1, 120, 0.14, 2)
        + generate_clustered_embeddings(1, 90, 0, 3)
    )
    rows = [(i, vector, 7 if i % 9 else 8) for i, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows += [
        (1000 + i, vector, 7)
        for i, vector in enumerate(
            [*invalid_vectors, [1.0, 2.0], [2e30, 4e30], [-1.0, -2.0]]
        )
    ]
    rows += [
        (2000, vectors[1], None),
        (2001, vectors[1], None),
        (None, vectors[1], 7),
        rows[2],
        (None, None, None),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            embeddings(spark, rows), SpillForestConfig(leaf_size=64)
        ),
        brute_force_dedup(rows),
    )


def test_deep_trees_have_high_recall_near_threshold(spark):
    rows = [
        (i, vector, 1)
        for i, vector in enumerate(generate_clustered_embeddings(2000, 2, 0.14, 4))
    ]
    actual = sorted(
        find_near_duplicate_vectors(
            embeddings(spark, rows), SpillForestConfig(leaf_size=32)
        ).collect()
    )
    expected = brute_force_dedup(rows)
    assert all(
        row.n_links <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row.n_links for row in actual)
        >= 0.99 * sum(expected_row[1] for expected_row in expected)
        > 1000
    )


@pytest.mark.parametrize("n_scattered", [0, 500])
def test_finds_all_edges_in_large_cluster_near_threshold(spark, n_scattered):
    rows = [
        (i, vector, 1)
        for i, vector in enumerate(
            generate_clustered_embeddings(1, 1000, 0.14, 5)
            + generate_clustered_embeddings(n_scattered, 1, 0, 6)
        )
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            embeddings(spark, rows), SpillForestConfig(leaf_size=128)
        ),
        brute_force_dedup(rows),
    )


def test_counts_edges_in_large_clique_without_pairwise_comparison(spark):
    clique_df = spark.range(100_000).selectExpr(
        "id AS vec_id", "array(1D, id / 1e6) AS embedding", "1 AS label"
    )
    counts_df = (
        find_near_duplicate_vectors(clique_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert counts_df.collect() == [(99_999, 0, 100_000)]


def test_empty_input_has_no_near_duplicates(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()
