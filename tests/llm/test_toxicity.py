"""Tests for toxicity scoring. All insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmario.llm.kneser_ney import with_probabilities
from firmario.llm.lookups import BROADCAST_CONFIG_KEY
from firmario.llm.queries import toxicity_scores
from firmario.llm.toxicity import fit_log_odds, score_toxicity, train_toxicity_model
from firmario.operators.frames import literal_frame
from tests.comparison import assert_same_rows
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import LARGE_INPUT_CONF, read_rows, settings


def make_comment(seed):
    """Generate a comment that contains a toxic word or phrase when ``seed`` is a multiple of four.

    The phrase's individual words are just as common in non-toxic comments.
    """
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    insults = {0: ["Grumpkin!", "grumpkin,", "go", "away"], 4: ["go away", "GO AWAY!"]}
    for term, pos in zip(
        insults.get(seed % 8, ["go", "away"] * 2), rng.sample(range(0, 80, 2), 4)
    ):
        words[pos] = term
    return " ".join(words)


def make_labels_df(spark, rows):
    return literal_frame(spark, rows, "doc_id BIGINT, toxic INT").withColumn(
        "text", F.lit("extra")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        [(i, make_comment(i)) for i in range(400)]
        + [(1000 + i, f"{make_comment(0)} {i}") for i in range(60)]
        + make_edge_case_rows()
    )
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (1000 + i, 1) for i in range(60)
    ]
    labels += [(0, 0), (1, None), (None, 1), (9000, 0), (77777, 1)]
    return train_toxicity_model(
        documents(spark, rows), make_labels_df(spark, labels), max_per_class=250
    )


def test_probabilities_match_kneser_ney_formula_and_sum_to_one(spark):
    rows = [(1, 2, 3, 0), (1, 3, 1, 2), (2, 3, 5, 0), (3, 1, 0, 4)]
    counts_df = literal_frame(
        spark, rows, "previous BIGINT, word BIGINT, ordinary BIGINT, toxic BIGINT"
    )
    bigrams_df = literal_frame(
        spark,
        [(v, w) for v in (1, 2, 3, 9) for w in (1, 2, 3, 9)],
        "previous BIGINT, word BIGINT",
    )
    actual = {
        row[:2]: row[2:] for row in with_probabilities(bigrams_df, counts_df).collect()
    }
    continuation = (1 - 0.75 + 0.75 * 2 * (1 + 1) / (4 + 3 + 1)) / 3
    assert actual[1, 2][0] == pytest.approx((3 - 0.75 + 0.75 * 2 * continuation) / 4)
    for previous in (1, 2, 3, 9):
        assert np.sum(
            [actual[previous, word] for word in (1, 2, 3, 9)], axis=0
        ) == pytest.approx([1, 1])


def test_calibration_recovers_known_coefficients():
    ratios = np.tile(np.linspace(-1, 1, 21), 2)
    labels = np.repeat([1, 0], 21)
    probabilities = 1 / (1 + np.exp(-(5 * ratios - 1)))
    weights = 1e7 * np.where(labels, probabilities, 1 - probabilities)
    assert fit_log_odds(ratios, labels, weights) == pytest.approx((5, -1), rel=1e-3)


def test_learns_toxic_words_and_phrases_despite_near_duplicate_training_data(
    spark, model
):
    scores_df = score_toxicity(
        documents(spark, [(i, make_comment(i)) for i in range(400, 600)]), model
    )
    assert_same_rows(
        scores_df.select("doc_id", "predicted"),
        [(i, i % 4 == 0) for i in range(400, 600)],
    )


def test_edge_case_scores_match_with_and_without_broadcast(spark, model):
    scores = score_toxicity(documents(spark, make_edge_case_rows()), model).collect()
    assert_same_rows(
        [(row.doc_id, row.predicted) for row in scores],
        [(row[0], 0) for row in make_edge_case_rows()],
    )
    assert all(0 <= row.score < 0.5 for row in scores)
    with settings(spark, LARGE_INPUT_CONF | {BROADCAST_CONFIG_KEY: "0"}):
        assert_same_rows(
            score_toxicity(documents(spark, make_edge_case_rows()), model), scores
        )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_scores_are_constant_when_a_class_is_missing(spark, labels):
    docs = documents(
        spark, [(0, make_comment(0)), (1, make_comment(1)), (2, "short"), (3, None)]
    )
    scores = score_toxicity(
        docs, train_toxicity_model(docs, make_labels_df(spark, labels))
    ).collect()
    assert len(scores) == 4 and len({round(row.score, 6) for row in scores}) == 1


def test_held_out_f1_score_meets_threshold(spark, data_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    held_out = [
        row
        for row in toxicity_scores(spark, data_dir).filter("held_out").collect()
        if row.doc_id in labels
    ]
    true_positives = sum(row.predicted * labels[row.doc_id] for row in held_out)
    assert (
        2 * true_positives / sum(row.predicted + labels[row.doc_id] for row in held_out)
        >= 0.75
    )
