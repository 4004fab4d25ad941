"""Scan-based search operators: attribute filters, keyword search and fuzzy matching."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.functions.text import count_matching_trigrams, jaccard, trigrams, words
from firmario.functions.values import all_of
from firmario.operators.frames import with_fields_evaluated_once
from firmario.operators.joins import join_children
from firmario.operators.ranking import top_k
from firmario.workspace import materialize_if_large

DEFAULT_THRESHOLD = 0.3


def filter_by_attributes(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Return rows that match all the equality filters. The predicates are pushed down to the scan."""
    return df.filter(
        all_of(F.col(column) == value for column, value in filters.items())
    )


def text_search(df: DataFrame, column: str, query: str) -> DataFrame:
    """Return rows whose text shares a whole word with the query, ignoring case, accents and a plural "s"."""
    return df.filter(F.arrays_overlap(words(column), words(F.lit(query))))


def with_similarity(df: DataFrame, column: str, query: str) -> DataFrame:
    """Add ``score``, the trigram similarity of a column to the query."""
    terms = trigrams(F.lit(query))
    sizes = F.struct(
        count_matching_trigrams(column, terms).alias("_shared"),
        F.array_size(trigrams(column)).alias("_size"),
    )
    score = F.when(
        F.isnotnull(column),
        jaccard(F.col("_shared"), F.col("_size"), F.array_size(terms)),
    )
    return (
        with_fields_evaluated_once(df, sizes)
        .withColumn("score", score)
        .drop("_shared", "_size")
    )


def fuzzy_filter(
    df: DataFrame, column: str, query: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return rows whose similarity to the query is at least ``threshold``, with the similarity in ``score``.

    The fraction of query trigrams found in a text is a cheap upper bound on its score, so it is used as a prefilter.
    """
    terms = trigrams(F.lit(query))
    upper_bound = count_matching_trigrams(column, terms) / F.greatest(
        F.array_size(terms), F.lit(1)
    )
    return with_similarity(df.filter(upper_bound >= threshold), column, query).filter(
        F.col("score") >= threshold
    )


def top_k_by_score(
    df: DataFrame, tiebreakers: Sequence[str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by descending ``score``, then ``tiebreakers``, ignoring columns missing from ``df``."""
    sort_exprs = {"score": F.desc("score")} | {
        name: F.asc_nulls_last(name) for name in tiebreakers
    }
    return top_k(
        df, [expr for name, expr in sort_exprs.items() if name in df.columns], k, by
    )


def fuzzy_top_k(
    parents: DataFrame,
    children: DataFrame,
    join_key: str,
    column: str,
    query: str,
    k: int,
    tiebreakers: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Join parents that fuzzy-match the query to their children and return the top ``k`` rows.

    Rows are ranked by score, then by the ``tiebreakers`` columns of either table, ascending with nulls last.
    """
    matches = fuzzy_filter(parents, column, query, threshold)
    # At most k parent rows per key can reach the result. The actual size of the matches determines the join strategy.
    matches = materialize_if_large(
        top_k_by_score(matches, tiebreakers, k, by=[join_key]).drop("place")
    )
    return top_k_by_score(join_children(matches, children, [join_key]), tiebreakers, k)
