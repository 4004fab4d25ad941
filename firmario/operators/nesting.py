"""Build the arrays of nested documents and filter documents by array contents.

Each document is one row. For stores that limit document size, a parent with many children can optionally be
split into parts. Each part repeats the parent's fields, holds a subset of its children and stores its part number
in the ``parte`` column, which is null for unsplit documents. Filters evaluate all parts of a document together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmario.functions.values import all_of
from firmario.operators.frames import union_all
from firmario.operators.joins import skew_join
from firmario.workspace import materialize_if_large

DOCUMENT_ID = "_id"
PART = "parte"
ELEMENTS_PER_PART = 20_000
# Above this many children, a document approaches Spark's 2 GB row size limit.
MAX_ELEMENTS = 2_000_000


class DocumentTooLarge(ValueError):
    """Raised when a parent has more children than fit in one row."""


def find_oversized_parents(
    children: Sequence[DataFrame], key: str, elements_per_part: int
) -> DataFrame:
    """Return ``(key, n_parts)`` for parents whose child count across all tables requires multiple parts."""
    counts = (
        union_all(child.select(key) for child in children).dropna().groupBy(key).count()
    )
    n_parts = F.ceil(F.col("count") / elements_per_part).cast("int")
    return materialize_if_large(
        counts.select(key, n_parts.alias("n_parts")).filter("n_parts > 1")
    )


def validate_document_size(
    parents: DataFrame, children: Sequence[DataFrame], key: str, max_elements: int
) -> None:
    """Fail fast if a parent has too many children for one document, before a task runs out of memory."""
    oversized = (
        find_oversized_parents(children, key, max_elements)
        .join(parents, key, "semi")
        .first()
    )
    if oversized:
        raise DocumentTooLarge(
            f"{oversized[key]} has over {max_elements} children; ask for documents in parts"
        )


def with_part_count(df: DataFrame, key: str, oversized: DataFrame) -> DataFrame:
    """Add ``n_parts``, defaulting to 1 for parents that are not oversized."""
    return skew_join(df, oversized, [key], "left").fillna({"n_parts": 1})


def explode_parts(parents: DataFrame) -> DataFrame:
    """Explode each parent into ``n_parts`` rows, one per part."""
    return parents.withColumn(PART, F.explode(F.sequence(F.lit(1), "n_parts")))


def nest_children(children: DataFrame, *keys: str) -> DataFrame:
    """Collect the single non-key column into a sorted array per parent, preserving duplicates."""
    (value_column,) = children.drop(*keys).columns
    return (
        children.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(value_column)).alias(value_column))
    )


def nest_in_parts(children: DataFrame, key: str, oversized: DataFrame) -> DataFrame:
    """Apply :func:`nest_children` per parent and part, assigning each child to a part by hashing only its value."""
    (value_column,) = children.drop(key).columns
    part = (
        F.when(F.col("n_parts") > 1, F.pmod(F.xxhash64(value_column), "n_parts") + 1)
        .otherwise(1)
        .cast("int")
    )
    elements = with_part_count(children.dropna(subset=key), key, oversized)
    return nest_children(
        elements.select(key, part.alias(PART), value_column), key, PART
    )


def element_count(array: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(array), F.lit(0))


def _filter_documents(docs: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    if PART not in docs.columns:
        return docs.filter(all_of(conditions))
    parts = docs.dropna(subset=PART)
    match_flags = parts.groupBy(DOCUMENT_ID).agg(
        all_of(F.bool_or(condition) for condition in conditions).alias("_met")
    )
    matched_parts = skew_join(parts, match_flags.filter("_met"), [DOCUMENT_ID], "semi")
    return docs.filter(F.isnull(PART) & all_of(conditions)).unionByName(matched_parts)


def find_field(docs: DataFrame, path: str, value: object) -> DataFrame:
    """Return documents whose field at the dotted ``path`` equals ``value``; a null struct never matches."""
    return docs.filter(F.col(path) == value)


def find_any(docs: DataFrame, path: str, value: object) -> DataFrame:
    """Return documents where any array element has ``value`` at the dotted ``path``."""
    return _filter_documents(docs, [F.array_contains(path, value)])


def find_regex(docs: DataFrame, path: str, pattern: str) -> DataFrame:
    """Return documents where any array element's text matches an unanchored regular expression."""
    return _filter_documents(docs, [F.exists(path, lambda text: text.rlike(pattern))])


def any_element_matches(conditions: Mapping[str, object]) -> Column:
    """Return whether a single element matches all conditions, keyed by dotted paths into one array; never null."""
    array_columns = {path.split(".")[0] for path in conditions}
    if len(array_columns) != 1:
        raise ValueError(
            f"The paths must lead into one array, not {sorted(array_columns)}"
        )

    def matches_conditions(element: Column) -> Column:
        return all_of(
            reduce(getitem, path.split(".")[1:], element) == value
            for path, value in conditions.items()
        )

    return F.coalesce(F.exists(array_columns.pop(), matches_conditions), F.lit(False))


def find_all(
    docs: DataFrame, conditions: Mapping[str, object], same_element: bool = False
) -> DataFrame:
    """Return documents that match all conditions. With ``same_element``, one element must match them all."""
    if same_element:
        return _filter_documents(docs, [any_element_matches(conditions)])
    return _filter_documents(
        docs, [F.array_contains(path, value) for path, value in conditions.items()]
    )
