"""Tests for secret scanning and redaction. All credentials are synthetic."""

import hashlib
import random
import re
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from firmario.llm import randomness
from firmario.llm.queries import secret_spans
from firmario.llm.secret_scan import compute_rejection_thresholds, redact, scan_secrets
from firmario.operators.frames import literal_frame
from tests.comparison import assert_same_rows
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import get_query_plan

PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def keys(encoding, length, n):
    rng = random.Random(encoding + str(length))
    return [
        "".join(rng.choices(randomness.ENCODINGS[encoding], k=length)) for _ in range(n)
    ]


def test_pattern_spans_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "PassWord",
        "token",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
        "é",
        "AKIA",
        "X7" * 4,
        "0f" * 6,
    ]
    rows = [
        (i, "".join(rng.choices(parts, k=80))) for i in range(400)
    ] + make_edge_case_rows()
    rows += [
        (500, "token=token: abcdefg"),
        (501, "🙂 ".join(keys("hex", 24, 3000))),
        (502, "0f" * 50_000),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = secret_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result))
    actual = result.collect()
    assert_same_rows(
        [row[:5] for row in actual], [reference_report(*row[:2]) for row in rows]
    )
    for row in actual:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_detects_random_keys_and_ignores_benign_tokens(spark):
    secrets = [
        key
        for encoding in ("upper_hex", "base32", "base62", "base64")
        for key in keys(encoding, 40, 50)
    ]
    benign_tokens = [
        "AbstractSingletonProxyFactoryBean",
        "usr/share/doc/python3/changelog",
        "a-long-title-about-the-year-2024",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "Aa1" * 12,
        "123e4567-e89b-12d3-a456-426614174000",
        "9" * 10 + "-" + "8" * 12,
        "Donaudampfschifffahrtsgesellschaft",
    ]
    texts = [
        f"é {token}. {generate_text(token, 9)}"
        for token in secrets + benign_tokens * 25
    ]
    spans = dict(scan_secrets(documents(spark, enumerate(texts))).collect())
    assert sum(
        spans[i] == [("random", 2, 42)] for i in range(len(secrets))
    ) >= 0.97 * len(secrets)
    assert not any(spans[i] for i in range(len(secrets), len(texts)))


def test_randomness_tests_are_calibrated_and_reject_non_random_tokens(spark):
    alphabet = randomness.ENCODINGS["base64"]
    token, symbols = F.col("token"), F.lit(alphabet)
    scores = randomness.standard_scores(token, symbols)
    p_values = [
        randomness.symbol_uniformity_p_value(token, symbols),
        randomness.class_uniformity_p_value(token, symbols),
        randomness.let(scores, randomness.runs_test),
        randomness.let(scores, randomness.serial_correlation),
        randomness.randomness_p_value(token, F.lit("base64")),
    ]
    sample_df = literal_frame(
        spark, [(key,) for key in keys("base64", 32, 4000)], "token STRING"
    )
    for rejection_rate in sample_df.agg(
        *[F.avg((p < 0.05).cast("int")) for p in p_values]
    ).first():
        assert 0.025 < rejection_rate < 0.08
    non_random_tokens = [
        "aB3" * 12,
        alphabet[26:52],
        "BxCyDzAwEvFuGtHs" * 2,
        alphabet,
        alphabet,
    ]
    actual = (
        literal_frame(spark, [(text,) for text in non_random_tokens], "token STRING")
        .select(*p_values)
        .collect()
    )
    assert all(row[i] < 1e-4 for i, row in enumerate(actual))


def test_normal_tail_matches_reference_cdf(spark):
    z_scores = [-3.0, -0.5, 0.0, 1.0, 4.0]
    actual = (
        spark.range(1)
        .select(*[randomness.normal_tail(F.lit(z)) for z in z_scores])
        .first()
    )
    assert list(actual) == pytest.approx(
        [NormalDist().cdf(-z) for z in z_scores], abs=1e-7
    )


def test_rejection_thresholds_are_computed_per_length_class(spark):
    # Grades 20 and 40 correspond to p-values of 1/32 and 1/1024.
    rows = (
        [(0, 20)] * 90
        + [(0, 0)] * 10
        + [(1, 20)] * 80
        + [(1, 40)] * 20
        + [(2, 40)]
        + [(2, 0)] * 99
    )
    assert compute_rejection_thresholds(
        literal_frame(spark, rows, "length_class INT, grade INT"), 0.05
    ) == {0: 20, 1: 40}


def test_overlapping_secrets_are_redacted_once(spark):
    key = keys("hex", 30, 1)[0]
    docs = documents(spark, [(1, f"token={key} é {key}"), (2, "nothing"), (3, None)])
    redacted_df = (
        scan_secrets(docs)
        .join(docs, "doc_id")
        .select(redact(F.col("text"), F.col("spans"), "#"))
    )
    assert_same_rows(redacted_df, [("# é #",), ("nothing",), (None,)])


def test_empty_input_returns_no_secrets(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()
