"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching them by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows; it has size statistics and needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_fields_evaluated_once(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of an expensive struct expression, evaluating it once per row.

    Spark would inline a plain column's expression into every downstream filter on it; a generator prevents that.
    """
    return (
        df.withColumn("_fields", fields)
        .select("*", F.inline(F.array("_fields")))
        .drop("_fields")
    )


def count_by_status(df: DataFrame, column: str, statuses: Sequence[str]) -> DataFrame:
    """Return a single row with a count per status, including zero counts."""
    return df.agg(
        *[F.count_if(F.col(column) == status).alias(status) for status in statuses]
    )
