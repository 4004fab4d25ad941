"""Fuzzy matching functions for Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from firmario.functions.text import SEPARATORS, TRIGRAM_PATTERN

_DEFINITIONS = (
    f"""trigrams(text STRING) RETURNS ARRAY<STRING> RETURN array_distinct(
        regexp_extract_all('  ' || regexp_replace(lower(text), r'{SEPARATORS}', '  ') || ' ', r'{TRIGRAM_PATTERN}', 1)
    )""",
    """set_similarity(a ARRAY<STRING>, b ARRAY<STRING>) RETURNS DOUBLE
        RETURN array_size(array_intersect(a, b)) / greatest(array_size(array_union(a, b)), 1)""",
    "similarity(a STRING, b STRING) RETURNS DOUBLE RETURN set_similarity(trigrams(a), trigrams(b))",
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``similarity(a, b)`` and ``trigrams(text)`` in a session; they run in the JVM like built-ins."""
    for definition in _DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
