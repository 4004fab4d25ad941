"""Predict a business's activity division from its trade name, and recommend secondary activities."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.text import split_comma_list, words
from firmario.models.holdout import is_held_out_company
from firmario.operators.frames import union_all, with_fields_evaluated_once
from firmario.operators.joins import skew_join
from firmario.operators.ranking import top_k
from firmario.register import COMPANY_KEY, division, is_head_office, read_table
from firmario.workspace import materialize, materialize_if_large

MAIN_ACTIVITY_COLUMN = "cnae_fiscal_principal"
# Additive smoothing pseudo-count for every word in every division.
SMOOTHING = 0.3
# Weight of a suggestion's relative frequency at each backoff level: same main activity, same division, all companies.
BACKOFF_WEIGHTS = {"activity": 1.0, "division": 1.0, "all": 0.01}


def predict_divisions(training: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``predicted_division`` and its probability, ``confidence``, using naive Bayes on trade name words.

    The model is a table with one row per word, which is joined to the names. Only one row per division (a
    two-character code) is collected to the driver.
    """
    training = materialize(
        training.select("division", words("nome_fantasia").alias("words"))
    )
    division_stats = sorted(
        training.groupBy("division").agg(F.count("*"), F.sum(F.size("words"))).collect()
    )
    if not division_stats:
        return names.selectExpr(
            "*", "string(NULL) AS predicted_division", "0D AS confidence"
        )
    counts = (
        training.select("division", F.explode("words").alias("word"))
        .groupBy("word", "division")
        .count()
    )
    lifts = F.map_from_entries(
        F.collect_list(F.struct("division", F.log1p(F.col("count") / SMOOTHING)))
    )
    vocabulary = materialize(counts.groupBy("word").agg(lifts.alias("lifts")))
    smoothing_total = SMOOTHING * max(1, vocabulary.count())
    codes = F.lit([code for code, _, _ in division_stats])
    log_priors = F.lit([math.log(n_names) for _, n_names, _ in division_stats])
    unseen_log_probs = F.lit(
        [
            math.log(SMOOTHING / (n_words + smoothing_total))
            for _, _, n_words in division_stats
        ]
    )

    def log_score(code: Column, index: Column) -> Column:
        base_score = log_priors[index] + F.size("lifts") * unseen_log_probs[index]
        return F.round(
            F.aggregate(
                "lifts", base_score, lambda acc, lift: acc + F.nvl(lift[code], F.lit(0))
            ),
            9,
        )

    distinct_names = names.select("nome_fantasia").distinct()
    name_words = materialize_if_large(
        distinct_names.withColumn("word", F.explode_outer(words("nome_fantasia")))
    )
    name_lifts = skew_join(name_words, vocabulary, ["word"], "left").groupBy(
        "nome_fantasia"
    )
    name_lifts = name_lifts.agg(F.collect_list("lifts").alias("lifts"))
    scored = with_fields_evaluated_once(
        name_lifts, F.struct(F.transform(codes, log_score).alias("scores"))
    )
    scored = with_fields_evaluated_once(
        scored, F.struct(F.array_max("scores").alias("best"))
    )
    predictions = scored.select(
        "nome_fantasia",
        codes[F.array_position("scores", F.col("best")) - 1].alias(
            "predicted_division"
        ),
        (
            1
            / F.aggregate(
                "scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - F.col("best"))
            )
        ).alias("confidence"),
    )
    return skew_join(names, predictions, ["nome_fantasia"], "left").select(
        *names.columns, *predictions.columns[1:]
    )


def predict_activity_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the division of held-out head offices from their trade names, to impute or validate activity codes."""
    head_offices = read_table(spark, data_dir, "estabelecimentos").filter(
        is_head_office()
    )
    complete_rows = head_offices.dropna(
        subset=[COMPANY_KEY, "nome_fantasia", MAIN_ACTIVITY_COLUMN]
    )
    examples = complete_rows.groupBy(COMPANY_KEY, "nome_fantasia").agg(
        F.min(division()).alias("division")
    )
    held_out = is_held_out_company()
    return predict_divisions(
        examples.filter(~held_out), examples.filter(held_out).drop("division")
    )


def _explode_activity_levels(df: DataFrame) -> DataFrame:
    """Repeat each row once per backoff level: main activity, division and all companies."""
    group_keys = {
        "activity": F.col(MAIN_ACTIVITY_COLUMN),
        "division": division(),
        "all": F.lit(""),
    }
    return union_all(
        df.withColumns({"level": F.lit(level), "peers": key})
        for level, key in group_keys.items()
    )


def suggest_activities(
    observed: DataFrame, main_activities: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` secondary activities per main activity, from observed ``(main, suggested_cnae)`` rows.

    A rare or unseen main activity backs off to its division, and then to the whole register.
    """
    group_cols = ["level", "peers"]
    item_col = "suggested_cnae"
    pairs = materialize(observed.groupBy(MAIN_ACTIVITY_COLUMN, item_col).count())
    counts = (
        _explode_activity_levels(pairs)
        .groupBy(*group_cols, item_col)
        .agg(F.sum("count").alias("n"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("n").alias("total"))
    # Take k + 1 because a group's top items may include the main activity itself.
    top_items = top_k(
        counts, [F.desc("n"), F.asc(item_col)], k + 1, by=group_cols
    ).join(totals, group_cols)
    weight = F.create_map(
        *[F.lit(part) for pair in BACKOFF_WEIGHTS.items() for part in pair]
    )[F.col("level")]
    candidates = skew_join(
        _explode_activity_levels(main_activities), top_items, group_cols
    ).filter(F.col(item_col) != F.col(MAIN_ACTIVITY_COLUMN))
    scores = candidates.groupBy(MAIN_ACTIVITY_COLUMN, item_col).agg(
        F.round(F.sum(weight * F.col("n") / F.col("total")), 12).alias("score")
    )
    return top_k(
        scores, [F.desc("score"), F.asc(item_col)], k, by=[MAIN_ACTIVITY_COLUMN]
    ).select(MAIN_ACTIVITY_COLUMN, "place", item_col)


def recommend_secondary_activities(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Recommend secondary activities for held-out companies, based on companies with the same main activity."""
    establishments = read_table(spark, data_dir, "estabelecimentos").dropna(
        subset=[COMPANY_KEY, MAIN_ACTIVITY_COLUMN]
    )
    secondary = F.explode(
        F.array_remove(
            split_comma_list("cnae_fiscal_secundaria"), F.col(MAIN_ACTIVITY_COLUMN)
        )
    ).alias("suggested_cnae")
    observed = (
        establishments.filter(~is_held_out_company())
        .select(COMPANY_KEY, MAIN_ACTIVITY_COLUMN, secondary)
        .distinct()
    )
    held_out = materialize_if_large(
        establishments.filter(is_held_out_company())
        .select(COMPANY_KEY, MAIN_ACTIVITY_COLUMN)
        .distinct()
    )
    suggestions = materialize_if_large(
        suggest_activities(
            observed, held_out.select(MAIN_ACTIVITY_COLUMN).distinct(), k
        )
    )
    return skew_join(held_out, suggestions, [MAIN_ACTIVITY_COLUMN]).select(
        COMPANY_KEY, MAIN_ACTIVITY_COLUMN, "place", "suggested_cnae"
    )


JOBS = [predict_activity_from_name, recommend_secondary_activities]
