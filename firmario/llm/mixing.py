"""Mix sources to target weights by Pareto order sampling (Rosén, 1997)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmario.llm.corpus import WORD_PATTERN, text_or_empty
from firmario.operators.frames import literal_frame, with_fields_evaluated_once
from firmario.operators.joins import SkewedTable, skew_join
from firmario.operators.ranking import assign_serial_ids
from firmario.sizing import ensure_parallelism
from firmario.workspace import materialize, materialize_and_count

_RANK_RANGE = 1 << 52
_BINS = 256


def _log_length_weight(size: Column) -> Column:
    return F.log2(size + 1)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights, with omitted sources defaulting to 0. A sequence is assigned round-robin to
    the sources in code point order, nulls last. ``budget`` is the output word count as a multiple of the corpus's,
    and ``max_copies`` caps the copies per document. When only some of a source's documents get an extra copy, their
    odds are proportional to ``inclusion_odds`` of their size. The default mildly downweights very short documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    inclusion_odds: Callable[[Column], Column] = _log_length_weight
    seed: int = 0


def _with_sampling_rank(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's word count and ``rank``, which orders rows by random odds divided by inclusion odds."""
    source = F.col("source").cast("string")
    row_hash = F.xxhash64(F.lit(config.seed), "doc_id", source, text_or_empty())
    rows = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        text_or_empty(),
        F.struct(source.alias("name")).alias("source"),
        ((F.pmod(row_hash, F.lit(_RANK_RANGE)) + 0.5) / _RANK_RANGE).alias("uniform"),
    )
    sized = with_fields_evaluated_once(
        rows,
        F.struct(
            F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
        ),
    )
    uniform = F.col("uniform")
    odds = config.inclusion_odds(F.col("size"))
    # Map the odds ratio q to q / (1 + q), which preserves the order and bounds the range.
    rank = F.floor(uniform / (uniform + (1 - uniform) * odds) * _RANK_RANGE)
    return sized.select("row", "doc_id", "source", "size", rank.alias("rank"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [
            ({"name": name}, float(weight)) for name, weight in weights.items()
        ]
        weight_rows = literal_frame(
            sources.sparkSession,
            weight_rows,
            "source STRUCT<name: STRING>, weight DOUBLE",
        )
        return sources.join(weight_rows, "source", "left").fillna(0.0, "weight")
    with_sort_keys = sources.select(
        "*", F.col("source.name").isNull().alias("is_unnamed"), "source.name"
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("id") - 1) % len(weights)
    ]
    return assign_serial_ids(with_sort_keys, ["is_unnamed", "name"]).select(
        *sources.columns, weight.alias("weight")
    )


def _compute_source_targets(ranked: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing any excess over a source's capacity."""
    source_sizes = ranked.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(source_sizes, config.weights))
    capacity = (config.max_copies * F.col("source_size")).cast("double")
    words_per_weight = -1.0
    next_words_per_weight = 0.0
    while next_words_per_weight > words_per_weight:
        words_per_weight = next_words_per_weight
        is_capped = F.col("weight") * words_per_weight >= capacity
        totals = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        n_words, capped_words, uncapped_weight = sources.agg(*totals).first()
        if uncapped_weight:
            next_words_per_weight = (
                config.budget * n_words - (capped_words or 0)
            ) / uncapped_weight
    return sources.select(
        "source",
        "source_size",
        F.least(F.col("weight") * words_per_weight, capacity).alias("target"),
    )


def _find_rank_cutoffs(ranked: DataFrame, sample_targets: DataFrame) -> DataFrame:
    """Find the rank cutoff per source whose cumulative word count is closest to the ``wanted`` column.

    Each pass builds a histogram of the remaining rank range and narrows it to the bin that reaches the target, which
    avoids sorting any source.
    """
    rows = SkewedTable(
        ranked.filter(F.col("size") > 0).select("source", "rank", "size"), ["source"]
    )
    rank_ranges = sample_targets.filter(F.col("wanted") > 0).withColumns(
        {"low": F.lit(0), "high": F.lit(_RANK_RANGE)}
    )
    rank = F.col("rank")
    low = F.col("low")
    high = F.col("high")
    words = F.col("words")
    words_before = F.sum(words).over(Window.partitionBy("source").orderBy(low)) - words
    n_unresolved = 1
    while n_unresolved:
        in_range = rows.join(rank_ranges).filter(rank.between(low, high))
        bins = in_range.groupBy(
            "source", "wanted", F.floor((rank - low) / (high - low + 1) * _BINS)
        )
        bins = bins.agg(
            F.min(rank).alias("low"),
            F.max(rank).alias("high"),
            F.sum("size").alias("words"),
        )
        bins = bins.select(
            "source", low, high, words, (F.col("wanted") - words_before).alias("wanted")
        )
        cutoff_bins = bins.filter((F.col("wanted") > 0) & (F.col("wanted") <= words))
        rank_ranges, n_unresolved = materialize_and_count(cutoff_bins, low < high)
    return rank_ranges.select(
        "source",
        F.when(2 * F.col("wanted") >= words, low).otherwise(low - 1).alias("cutoff"),
    )


def _build_sampling_plan(ranked: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, guaranteed copies per document, and rank cutoff for an extra copy."""
    base_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = _compute_source_targets(ranked, config).withColumn("certain", base_copies)
    remainders = targets.select(
        "source",
        (F.col("target") - F.col("certain") * F.col("source_size")).alias("wanted"),
    )
    return materialize(
        targets.join(_find_rank_cutoffs(ranked, remainders), "source", "left")
    )


def _with_copies(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    is_sampled = F.coalesce(F.col("rank") <= F.col("cutoff"), F.lit(False))
    return skew_join(ranked, plan, ["source"]).withColumn(
        "copies", F.col("certain") + is_sampled.cast("long")
    )


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, copies`` for each row, with sizes in words.

    Every document first gets one copy for each time its whole source fits in the target. The remainder is a sample
    with a fixed word count: the lowest-ranked documents whose total comes closest to it. A source therefore misses
    its target by at most half a document, and the result does not depend on row order or partitioning.

    A null source is treated as a separate source. Null and empty texts have size 0. Duplicate rows (same id, source
    and text) are counted separately, but share one random draw and so get the same number of copies.
    """
    ranked = materialize(
        _with_sampling_rank(
            ensure_parallelism(docs.select("doc_id", "source", "text")), config
        ).drop("row")
    )
    output_words = (F.col("copies") * F.col("size")).alias("taken")
    source = F.col("source.name").alias("source")
    allocated = _with_copies(ranked, _build_sampling_plan(ranked, config))
    return allocated.select(
        "doc_id", "size", "source_size", "target", output_words, source, "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged according to its ``allocate_copies`` count."""
    ranked = _with_sampling_rank(ensure_parallelism(docs), config)
    allocated = _with_copies(
        ranked,
        _build_sampling_plan(
            materialize(ranked.select("source", "size", "rank")), config
        ),
    )
    return allocated.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")
