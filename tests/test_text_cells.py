from itertools import combinations, product

import pytest

from firmario.operators import text_cells
from firmario.operators.frames import literal_frame
from firmario.operators.similarity_join import (
    similar_groups,
    similar_pairs,
    similarity_join,
)
from tests.comparison import assert_same_rows
from tests.test_similarity import distinct, generate_random_texts, score_pairs
from tests.traffic import generate_names, count_shuffled_rows


def test_similarity_join_shuffles_texts_instead_of_keys(spark, as_if_large):
    names_df = literal_frame(spark, zip(generate_names(300)), "t STRING")

    def run_join():
        assert (
            similarity_join(
                names_df.toDF("l"), "l", names_df, "t", 0.45, common_from=0
            ).count()
            == 300
        )

    assert 0 < count_shuffled_rows(spark, run_join) < 300 * 100


@pytest.mark.parametrize("texts_per_cell, threshold", [(4, 0.2), (60, 0.6)])
def test_each_pair_is_emitted_once_across_many_and_skewed_cells(
    spark, monkeypatch, texts_per_cell, threshold
):
    monkeypatch.setattr(text_cells, "TEXTS_PER_CELL", texts_per_cell)
    left = generate_random_texts(2, 100) + [("x", "AÇAÍ \U00020000b")]
    right = (
        generate_random_texts(3, 300)
        + [("x", "açaí \U00020000b!")]
        + [("x", "ab" + "!" * n) for n in range(40)]
    )
    dfs = literal_frame(spark, left, "g STRING, l STRING"), literal_frame(
        spark, right, "g STRING, r STRING"
    )
    joined_df = similarity_join(
        dfs[0], "l", dfs[1], "r", threshold, ["g"], common_from=20
    )
    assert_same_rows(
        joined_df, score_pairs(product(distinct(left), distinct(right)), threshold)
    )
    pairs_df = similar_pairs(dfs[1], "r", threshold, ["g"])
    assert_same_rows(pairs_df, score_pairs(combinations(distinct(right), 2), threshold))


def test_near_duplicates_in_skewed_cell_form_one_component(spark, monkeypatch):
    monkeypatch.setattr(text_cells, "TEXTS_PER_CELL", 20)
    branches_df = spark.range(300).selectExpr(
        "concat('PADARIA SOL NASCENTE ', id) AS t"
    )
    assert similar_groups(branches_df, "t", 0.6).groupBy("component").count().select(
        "count"
    ).collect() == [(300,)]
