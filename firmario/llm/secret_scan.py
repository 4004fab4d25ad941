"""Detect secrets with regexes and randomness tests, using only built-in Spark functions.

Three regexes cover the simple cases. In addition, every long token that could be an encoded key goes through the
tests in the ``randomness`` module. Tokens found to be non-random, such as paths and identifiers, are filtered out,
and the rest are reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmario.llm.corpus import select_texts
from firmario.llm.randomness import infer_encoding, let, randomness_p_value
from firmario.sizing import ensure_parallelism
from firmario.workspace import materialize

# Tie-break order for spans with the same start offset.
PATTERN_KINDS = ["assign", "access", "hex"]
KINDS = [*PATTERN_KINDS, "random"]
# Regexes for a credential assignment, a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
_LONG_HEX = r"[0-9a-f]{24,}"
_MIN_ASSIGNED_LENGTH = 6
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Words and plain numbers use only one character class: digits, uppercase or lowercase.
_ONE_CLASS_ONLY = "^(?:[^A-Za-z]*|[^0-9a-z]*|[^0-9A-Z]*)$"
# P-values are counted in log-scale buckets (grades) to bound the size of the table used to compute thresholds.
_GRADES_PER_HALVING, _MAX_GRADE = 4, 240
_MATCHES_TYPE = "ARRAY<STRUCT<start: INT, end: INT, text: STRING>>"


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling; appending one result at a time would be quadratic."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def _matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches, deriving offsets from the cumulative gap and match lengths."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            lambda a, b: a + b,
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(end - F.length(match), end, match),
        )
        return F.when(F.size(matches) > 0, spans.cast(_MATCHES_TYPE)).otherwise(
            F.array().cast(_MATCHES_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _tag_spans(matches: Column, kind: str) -> Column:
    order = F.lit(KINDS.index(kind)).alias("order")
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"), order, match["end"].alias("end")
        ),
    )


def _pattern_spans(text: Column) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["text"], _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    matches = [
        F.filter(_matches(text, _ASSIGNMENT), has_long_value),
        _matches(text, _ACCESS_KEY),
    ]
    return F.concat(
        *map(_tag_spans, [*matches, _matches(text, _LONG_HEX)], PATTERN_KINDS)
    )


def _score_candidate_tokens(text: Column, min_length: int) -> Column:
    """Find candidate keys with their ``length_class`` (log2 bucket of relative length) and ``grade`` (p-value bucket)."""

    def score_token(token: Column) -> Column:
        p_value = F.greatest(
            randomness_p_value(token["text"], token["encoding"]), F.lit(1e-300)
        )
        grade = F.least(
            F.floor(-F.log2(F.least(p_value, F.lit(1.0))) * _GRADES_PER_HALVING),
            F.lit(_MAX_GRADE),
        )
        length_class = F.floor(F.log2(F.length(token["text"]) / min_length))
        return (
            token.withField("length_class", length_class)
            .withField("grade", grade)
            .dropFields("text", "encoding")
        )

    tokens = _matches(
        text, f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}"
    )
    candidates = F.filter(tokens, lambda token: ~token["text"].rlike(_ONE_CLASS_ONLY))
    with_encoding = F.transform(
        candidates,
        lambda token: token.withField("encoding", infer_encoding(token["text"])),
    )
    return F.transform(
        F.filter(with_encoding, lambda token: token["encoding"].isNotNull()),
        score_token,
    )


def compute_rejection_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Return the minimum grade per length class at which the Benjamini-Hochberg procedure rejects randomness.

    Each class is tested separately over all of its tokens. The tests have much more power on longer tokens, so the
    false discovery rate is divided by four each time the length doubles. Classes with no rejections are omitted.
    """
    class_window = Window.partitionBy("length_class")
    tail_fraction = F.sum("count").over(class_window.orderBy(F.desc("grade"))) / F.sum(
        "count"
    ).over(class_window)
    is_discovery = F.pow(0.5, F.col("grade") / _GRADES_PER_HALVING) <= (
        tail_fraction * false_discovery_rate / F.pow(4, "length_class")
    )
    grade_counts = (
        tokens.groupBy("length_class", "grade")
        .count()
        .withColumn("is_discovery", is_discovery)
    )
    return dict(
        grade_counts.filter("is_discovery")
        .groupBy("length_class")
        .agg(F.min("grade"))
        .collect()
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Drop ``random`` spans that are contained in an earlier span. The input must be sorted."""

    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            is_covered = F.coalesce(F.get(max_ends, i - 1), F.lit(0)) >= span["end"]
            return (span["order"] < len(PATTERN_KINDS)) | ~is_covered

        return F.filter(spans, should_keep)

    return let(_prefix_scan(spans["end"], F.greatest), filter_spans)


def scan_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Scan documents for secrets, returning ``doc_id`` and ``spans`` for each row.

    ``spans`` is an array of ``(kind, start, end)`` with offsets in code points and an exclusive end. A regex span
    covers the full match and is always reported. Among tokens of at least ``min_length`` characters rejected as
    non-random, the expected fraction that are actually random is at most about ``false_discovery_rate``. Null or
    empty text has no spans, and rows are not deduplicated.
    """
    text = F.col("text")
    scan_cols = _pattern_spans(text).alias("spans"), _score_candidate_tokens(
        text, min_length
    ).alias("tokens")
    scanned = materialize(
        ensure_parallelism(select_texts(docs)).select("doc_id", *scan_cols)
    )
    thresholds = compute_rejection_thresholds(
        scanned.select(F.inline("tokens")), false_discovery_rate
    )
    # No text is long enough to need more than 32 length classes.
    threshold_lookup = F.lit(
        [thresholds.get(length_class, _MAX_GRADE + 1) for length_class in range(32)]
    )
    random_tokens = F.filter(
        "tokens", lambda token: token["grade"] < threshold_lookup[token["length_class"]]
    )
    spans = let(
        F.sort_array(F.concat("spans", _tag_spans(random_tokens, "random"))),
        _drop_covered_spans,
    )

    def label_span(span: Column) -> Column:
        kind = F.lit(KINDS)[span["order"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return scanned.select("doc_id", F.transform(spans, label_span).alias("spans"))


def redact(text: Column, spans: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each contiguous range covered by spans from ``scan_secrets`` with a single placeholder."""

    def replace_spans(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = max_ends[i]
            gap = F.substr(text, prev_end + 1, span["start"] - prev_end)
            return F.when(
                (span["start"] > prev_end) | (i == 0), F.concat(gap, F.lit(placeholder))
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    return let(
        _prefix_scan(F.array_prepend(spans["end"], 0), F.greatest), replace_spans
    )
