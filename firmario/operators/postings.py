"""Inverted indexes as tables: one posting per term and entry, searched by joining on the term."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmario.operators.joins import join_many_to_many, skew_join
from firmario.sizing import input_bytes, task_count
from firmario.sources.tables import write_parquet

# Up to this many probe terms are pushed down to the index scan as IN lists; above that, range predicates are used.
MAX_LISTED_TERMS = 1_000
_N_TERM_RANGES = 64
# For longer IN lists, Parquet reads every page between the minimum and maximum term.
_TERMS_PER_LIST = 10
# Each short IN list is inlined in the scan's generated code, and the JVM does not compile oversized methods.
_MAX_SHORT_LISTS = 3
# Keeps floating-point error from tightening a bound.
_EPSILON = 1e-9
_BATCHES_PER_CHUNK = 100
# Range partitioning balances by row count, so cap the row size to avoid skewed partitions.
_POSTINGS_PER_ROW = 128
# Stored input size per range partition, chosen so one task can sort its postings in memory.
_INPUT_BYTES_PER_RANGE = 4 << 20
_MAX_FILES = 2_000


def build_postings(
    df: DataFrame, entry_columns: Sequence[str], terms: Column
) -> DataFrame:
    """Explode ``terms``, an array without duplicates or nulls, into ``(*entry_columns, n_terms, term)`` rows."""
    with_terms = df.select(*entry_columns, terms.alias("_terms"))
    with_counts = with_terms.select(
        *entry_columns, F.size("_terms").alias("n_terms"), "_terms"
    )
    # A plain explode would add a filter on the array's size, which would recompute the terms.
    return with_counts.select(
        *entry_columns, "n_terms", F.explode_outer("_terms").alias("term")
    ).dropna(subset="term")


def _aggregate_posting_batches(
    listed: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        postings = pa.Table.from_batches(chunk)
        group_columns = postings.drop_columns(listed).column_names
        grouped = postings.group_by(group_columns, use_threads=False).aggregate(
            [(name, "list") for name in listed]
        )
        list_arrays = {
            name: grouped[f"{name}_list"].combine_chunks() for name in listed
        }
        offsets = list_arrays[listed[0]].offsets.to_numpy()
        split_offsets = np.union1d(
            offsets, np.arange(0, len(postings), _POSTINGS_PER_ROW)
        )
        rows = grouped.select(group_columns).take(
            offsets.searchsorted(split_offsets[:-1], "right") - 1
        )
        for name, values in list_arrays.items():
            rows = rows.append_column(
                name, pa.ListArray.from_arrays(split_offsets, values.flatten())
            )
        yield from rows.to_batches()


def build_posting_lists(postings: DataFrame, listed: Sequence[str]) -> DataFrame:
    """Collect the ``listed`` columns into bounded-length arrays within each partition, grouping by the other columns."""
    schema_df = postings.select(
        *postings.drop(*listed).columns, *[F.array(name).alias(name) for name in listed]
    )
    return postings.mapInArrow(
        partial(_aggregate_posting_batches, list(listed)), schema_df.schema.toNullable()
    )


def write_postings(
    postings: DataFrame,
    path: str,
    sort_columns: Sequence[Column | str],
    entry_column: str,
) -> DataFrame:
    """Overwrite the index at ``path`` and read it back.

    Postings are globally sorted by ``sort_columns``. Files are also range-partitioned by ``entry_column``, so a very
    frequent term spans several files. Postings are shuffled and sorted as short lists that store their term only once.
    """
    listed = [entry_column, "n_terms"]
    n_partitions = max(
        task_count(postings),
        min(input_bytes(postings) // _INPUT_BYTES_PER_RANGE, _MAX_FILES),
    )
    partitioned = build_posting_lists(postings, listed).repartitionByRange(
        n_partitions, *sort_columns, F.col(entry_column)[0]
    )
    sorted_postings = partitioned.sortWithinPartitions(*sort_columns).select(
        *partitioned.drop(*listed).columns, F.inline(F.arrays_zip(*listed))
    )
    return write_parquet(
        sorted_postings.select(*postings.columns), path, compression="zstd"
    )


def prune_postings(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """Push probe terms down to the index scan to skip non-matching row groups and, with few terms, pages too."""

    def to_sql_literal(term: str) -> str:
        return f"string(X'{term.encode().hex()}')"

    distinct_terms = probes.select("term").distinct()
    terms = [
        to_sql_literal(row.term)
        for row in distinct_terms.orderBy("term").take(MAX_LISTED_TERMS + 1)
    ]
    if len(terms) > MAX_LISTED_TERMS:
        ranges = distinct_terms.repartitionByRange(_N_TERM_RANGES, "term").groupBy(
            F.spark_partition_id()
        )
        bounds = ranges.agg(F.min("term"), F.max("term")).collect()
        return postings.filter(
            " OR ".join(
                f"term BETWEEN {to_sql_literal(lower)} AND {to_sql_literal(upper)}"
                for _, lower, upper in bounds
            )
        )
    if not terms:
        return postings.limit(0)
    in_lists = [
        ", ".join(terms[start : start + _TERMS_PER_LIST])
        for start in range(0, len(terms), _TERMS_PER_LIST)
    ]
    if len(in_lists) > _MAX_SHORT_LISTS:
        in_lists = [", ".join(terms)]
    return postings.filter(" OR ".join(f"term IN ({in_list})" for in_list in in_lists))


def search_postings(
    postings: DataFrame, probes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Match a table of probes against an index; both come from :func:`build_postings`.

    Returns one row per probe-entry pair that matches on the ``scope`` columns and shares a term, with the columns
    from both sides and ``n_matched``.
    """
    matches = join_many_to_many(
        probes.drop("n_terms"), postings.drop("n_terms"), [*scope, "term"]
    ).drop("term")
    return matches.groupBy(*matches.columns).agg(
        F.count("*").cast("int").alias("n_matched")
    )


def select_rarest_terms(
    probes: DataFrame,
    frequencies: DataFrame,
    threshold: float,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Apply prefix filtering: keep just enough of each probe's rarest terms to match any entry meeting the threshold.

    ``frequencies`` has a ``count`` per scope and term. It only affects which terms are chosen, so it may be sampled.
    """
    frequency_window = Window.partitionBy(*probes.drop("term").columns).orderBy(
        F.desc_nulls_last("count"), "term"
    )
    with_frequencies = skew_join(probes, frequencies, [*scope, "term"], "left")
    ranked = with_frequencies.withColumn("place", F.row_number().over(frequency_window))
    return ranked.filter(
        F.col("place") >= F.col("n_terms") * threshold - _EPSILON
    ).drop("count", "place")


def find_similar_candidates(
    postings: DataFrame,
    rarest_terms: DataFrame,
    threshold: float,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return probe-entry pairs whose Jaccard similarity could meet the threshold, with no false negatives.

    ``rarest_terms`` comes from :func:`select_rarest_terms`. A pair is kept only if it would meet the threshold
    assuming all unprobed terms match. The result has the columns from both sides, with the entry's ``n_terms``.
    """
    n_entry_terms = F.col("n_terms")
    n_probe_terms = F.col("_probe_terms")
    min_overlap = (n_entry_terms + n_probe_terms) * (
        threshold / (1 + threshold)
    ) - _EPSILON
    matches = join_many_to_many(
        rarest_terms.withColumnRenamed("n_terms", "_probe_terms"),
        postings,
        [*scope, "term"],
    )
    length_filtered = matches.filter(
        F.least(n_entry_terms, n_probe_terms) >= min_overlap
    ).drop("term")
    n_unprobed = F.ceil(n_probe_terms * threshold - _EPSILON) - 1
    match_counts = length_filtered.groupBy(*length_filtered.columns).count()
    return match_counts.filter(F.col("count") + n_unprobed >= min_overlap).drop(
        "count", "_probe_terms"
    )
