from firmario.operators import text_cells
from firmario.operators.banding import approx_similar_pairs
from firmario.operators.frames import literal_frame
from tests.comparison import assert_same_rows
from tests.test_similarity import generate_random_texts
from tests.traffic import count_shuffled_rows


def test_approx_similar_pairs_shuffles_fewer_rows_than_total_bands(spark):
    hashes_df = spark.range(5_000).selectExpr("string(xxhash64(id)) AS t")
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: approx_similar_pairs(hashes_df, "t", 0.7).collect()
        )
        < 5_000 * 20
    )


def test_approx_similar_pairs_is_independent_of_cell_size(spark, monkeypatch):
    rows = generate_random_texts(7, 400) + [("x", "ab" + "!" * n) for n in range(80)]
    texts_df = literal_frame(spark, rows, "g STRING, t STRING")
    expected = approx_similar_pairs(texts_df, "t", 0.7).collect()
    monkeypatch.setattr(text_cells, "TEXTS_PER_CELL", 10)
    assert len(expected) > 80 * 79 / 2
    assert_same_rows(approx_similar_pairs(texts_df, "t", 0.7), expected)
