"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared continuation counts.

P(w | v) = (max(c(v w) - D, 0) + D * followers(v) * Q(w)) / c(v)
Q(w)     = (max(contexts(w) - D, 0) + D * distinct words * S(w)) / distinct bigrams
S(w)     = (contexts(w) + 1) / (distinct bigrams + distinct words + 1), counted over both classes
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmario.operators.joins import skew_join
from firmario.workspace import materialize

CLASSES = ["ordinary", "toxic"]


def _interpolated_probability(
    count: Column, total: Column, n_types: Column, backoff: Column, discount: float
) -> Column:
    """Interpolate the discounted relative frequency with the lower-order probability, used alone if there is no data."""
    discounted_count = F.greatest(count - discount, F.lit(0.0))
    return F.coalesce(
        F.try_divide(discounted_count + discount * n_types * backoff, total), backoff
    )


def with_probabilities(
    bigrams: DataFrame, counts: DataFrame, discount: float = 0.75
) -> DataFrame:
    """Return the probability of each distinct ``(previous, word)`` under both classes, in columns named by class.

    ``counts`` has one row per observed bigram, with its per-class counts in columns of the same names.
    """
    type_counts = [
        F.count_if(F.col(name) > 0).alias(f"{name}_types") for name in CLASSES
    ]
    totals = [F.sum(name).alias(f"{name}_total") for name in CLASSES]
    by_context = materialize(
        counts.groupBy("previous").agg(F.struct(*type_counts, *totals).alias("context"))
    )
    by_word = materialize(
        counts.groupBy("word").agg(*type_counts, F.count("*").alias("shared_types"))
    )
    names = [*CLASSES, "shared"]
    n_bigrams = [
        F.coalesce(F.sum(f"{name}_types"), F.lit(0)).alias(f"{name}_bigrams")
        for name in names
    ]
    n_words = [
        F.count_if(F.col(f"{name}_types") > 0).alias(f"{name}_words") for name in names
    ]
    sizes = by_word.agg(*n_bigrams, *n_words).first()

    def class_probability(name: str) -> Column:
        shared_prob = (F.col("shared_types") + 1) / (
            sizes["shared_bigrams"] + sizes["shared_words"] + 1
        )
        class_sizes = F.lit(sizes[f"{name}_bigrams"]), F.lit(sizes[f"{name}_words"])
        continuation_prob = _interpolated_probability(
            F.col(f"{name}_types"), *class_sizes, shared_prob, discount
        )
        context_counts = F.col(f"context.{name}_total"), F.col(f"context.{name}_types")
        return _interpolated_probability(
            F.col(name), *context_counts, continuation_prob, discount
        ).alias(name)

    joined = bigrams.join(counts, ["previous", "word"], "left")
    joined = skew_join(
        skew_join(joined, by_context, ["previous"], "left"), by_word, ["word"], "left"
    ).fillna(0)
    return joined.select("previous", "word", *map(class_probability, CLASSES))
