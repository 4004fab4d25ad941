import numpy as np
import pytest

from firmario.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    select_mixtures,
    train_profiles,
)
from firmario.llm.queries import document_languages
from tests.comparison import assert_same_rows
from tests.llm.support import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import read_rows


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (i, generate_text(i, 200, lang), lang, "web")
        for lang in SYLLABLES
        for i in range(10)
    ]
    return train_profiles(
        documents(
            spark,
            rows + [(1, "123", "letterless", "web"), (2, "no label", None, "web")],
        )
    )


def test_identifies_languages_and_proportions_in_multilingual_documents(
    spark, profiles
):
    texts = [
        generate_text(1, 140, "fr") + "\n" + generate_text(2, 60, "en"),
        generate_text(3, 300, "ru").upper() + " the",
        " ".join(
            generate_text(4, n_words, lang)
            for lang, n_words in [("en", 50), ("ru", 30), ("fr", 20)]
        ),
    ]
    actual = sorted(
        identify_languages(documents(spark, enumerate(texts)), profiles).collect()
    )
    expected = [{"fr": 0.7, "en": 0.3}, {"ru": 1.0}, {"en": 0.5, "ru": 0.3, "fr": 0.2}]
    assert profiles.languages == ["en", "fr", "ru"]
    for row, proportions in zip(actual, expected, strict=True):
        assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
        assert (row.lang_pred, row.score) == row.languages[0]


def test_mixture_weights_maximize_likelihood():
    rng = np.random.default_rng(4)
    likelihoods = rng.uniform(0.001, 0.2, (2, 500))
    likelihoods[(rng.random(500) < 0.25).astype(int), np.arange(500)] = 1
    counts = rng.integers(1, 4, 500).astype(float)
    weights, _ = select_mixtures(likelihoods, counts, np.array([500]), penalty=6)
    best_weight = max(
        np.linspace(0, 1, 1001),
        key=lambda weight: counts @ np.log([weight, 1 - weight] @ likelihoods),
    )
    assert weights[:, 0] == pytest.approx([best_weight, 1 - best_weight], abs=0.002)
    assert select_mixtures(likelihoods, counts, np.array([500]), penalty=1e6)[0][
        :, 0
    ] == pytest.approx([1, 0])


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = make_edge_case_rows() + [(1, "漢字"), (2, "́ ²")]
    actual = identify_languages(documents(spark, rows), profiles).collect()
    expected = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred in SYLLABLES) for row in actual], expected
    )
    assert all(
        (
            0 < row.score <= 1
            if row.languages
            else (row.lang_pred, row.score) == ("und", 0)
        )
        for row in actual
    )


def test_language_filter_keeps_high_scoring_documents(spark, profiles):
    multilingual_text = " ".join(generate_text(5, 40, lang) for lang in SYLLABLES)
    docs = documents(
        spark,
        [
            (1, generate_text(1, 30)),
            (1, generate_text(1, 30)),
            (2, multilingual_text),
            (3, "42"),
            (4, None),
        ],
    )
    filtered_df = filter_by_language_score(docs, profiles, 0.5)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id"), [(1,), (1,)])

    empty_profiles = train_profiles(documents(spark, []))
    assert_same_rows(
        filter_by_language_score(docs, empty_profiles, 0.5).select("doc_id"),
        [(1,), (1,), (2,)],
    )
    assert {
        row.lang_pred for row in identify_languages(docs, empty_profiles).collect()
    } == {"und"}
    assert identify_languages(documents(spark, []), profiles).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    held_out = document_languages(spark, data_dir).filter("held_out").collect()
    assert len(held_out) > 200
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.99
