from firmario.operators import text_cells
from firmario.operators.frames import literal_frame
from firmario.operators.similarity_join import similar_pairs
from tests.traffic import generate_names, count_shuffled_rows


def test_name_is_shuffled_at_most_once_per_prefix_trigram(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(text_cells, "TEXTS_PER_CELL", 100)
    names = generate_names(200)
    texts_df = literal_frame(
        spark, zip(names + [name.lower() for name in names]), "t STRING"
    )
    pairs_df = similar_pairs(texts_df, "t", 0.8, common_from=0)
    actual = []
    assert (
        400
        < count_shuffled_rows(spark, lambda: actual.extend(pairs_df.collect()))
        <= 400 * 6
    )
    assert sorted(actual) == sorted((name, name.lower(), 1.0) for name in names)
