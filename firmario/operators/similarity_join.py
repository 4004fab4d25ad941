"""Exact trigram similarity joins and clustering that avoid an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.operators.graph.components import connected_components
from firmario.operators.trigram_keys import COMMON_TRIGRAM_THRESHOLD, KeyedTexts
from firmario.workspace import materialize

# Minimum group size at which it pays to skip comparisons between texts that are already connected.
LARGE_FAMILY_THRESHOLD = 200


def similarity_join(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    threshold: float,
    within: Sequence[str] = (),
    common_from: int = COMMON_TRIGRAM_THRESHOLD,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join left and right texts that match on the ``within`` columns and meet the similarity threshold.

    Returns distinct ``(*within, left_col, right_col, score, *carry)`` rows. ``carry`` lists extra columns of
    ``right`` to pass through, which avoids joining the result back to it.
    """

    def prepare_side(
        df: DataFrame, column: str, is_left: bool, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        rows = df.dropna(subset=[*within, column]).select(
            *within, F.col(column).alias("text"), *extra_cols
        )
        return rows.distinct().withColumn("is_left", F.lit(int(is_left)))

    sides = prepare_side(left, left_col, True), prepare_side(
        right, right_col, False, carry
    )
    texts = KeyedTexts(
        sides[0].unionByName(sides[1], allowMissingColumns=True),
        within,
        threshold,
        common_from,
    )
    pairs = texts.pairs(F.col("is_left")).select(
        "b.*", F.col("a.text").alias("left_text"), "score"
    )
    text_cols = F.col("left_text").alias(left_col), F.col("text").alias(right_col)
    return pairs.select(*within, *text_cols, "score", *carry)


def similar_pairs(
    df: DataFrame,
    column: str,
    threshold: float,
    within: Sequence[str] = (),
    owner: str | None = None,
    common_from: int = COMMON_TRIGRAM_THRESHOLD,
) -> DataFrame:
    """Find all pairs of distinct texts that match on the ``within`` columns and meet the similarity threshold.

    Returns ``(*within, text_a, text_b, score)`` with ``text_a < text_b``. If an ``owner`` column is given, pairs
    of texts used exclusively by the same owner are excluded, such as the numbered branches of a retail chain.
    """
    texts = _build_keyed_texts(df, column, threshold, within, owner, common_from)
    family_id = F.col("set_id")
    if owner:
        family_id = F.coalesce(
            F.concat(F.lit("owner "), F.col("owner").cast("string")),
            family_id.cast("string"),
        )
    ordered_texts = (
        "least(a.text, b.text) AS text_a",
        "greatest(a.text, b.text) AS text_b",
    )
    return texts.pairs(family_id).selectExpr(
        *[f"a.`{name}`" for name in within], *ordered_texts, "score"
    )


def similar_groups(
    df: DataFrame, column: str, threshold: float, within: Sequence[str] = ()
) -> DataFrame:
    """Cluster similar texts into connected components, returning ``(*within, column, component)`` without singletons.

    To avoid comparing all pairs in a large group of near-duplicates, texts are first linked to one representative
    per key. This connects nearly all of them, and a second pass compares only texts in different components.
    """
    texts = _build_keyed_texts(
        df, column, threshold, within, None, COMMON_TRIGRAM_THRESHOLD
    )

    def build_edges(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.selectExpr("a.set_id AS src", "b.set_id AS dst"))

    has_large_group = _has_large_family(texts.sets, within)
    edges = build_edges(texts.pairs(F.col("set_id"), leaders_only=has_large_group))
    if has_large_group:
        clustered = texts.sets.join(
            connected_components(edges).toDF("set_id", "linked_to"), "set_id", "left"
        )
        edges = edges.union(
            build_edges(
                texts.pairs(F.coalesce("linked_to", "set_id"), materialize(clustered))
            )
        )
    labelled = texts.sets.join(
        connected_components(edges).withColumnRenamed("node", "set_id"), "set_id"
    )
    return labelled.select(*within, F.col("text").alias(column), "component")


def _build_keyed_texts(
    df: DataFrame,
    column: str,
    threshold: float,
    within: Sequence[str],
    owner: str | None,
    common_from: int,
) -> KeyedTexts:
    non_null_df = df.dropna(subset=[*within, column])
    key_cols = [*within, F.col(column).alias("text")]
    if not owner:
        return KeyedTexts(
            non_null_df.select(*key_cols).distinct(), within, threshold, common_from
        )
    sole_owner = F.when(F.min(owner) == F.max(owner), F.min(owner)).alias("owner")
    return KeyedTexts(
        non_null_df.groupBy(*key_cols).agg(sole_owner), within, threshold, common_from
    )


def _has_large_family(sets: DataFrame, group_cols: Sequence[str]) -> bool:
    return (
        not sets.groupBy(*group_cols)
        .count()
        .filter(F.col("count") >= LARGE_FAMILY_THRESHOLD)
        .isEmpty()
    )
