"""Operators that decode raw code and text columns into readable values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.functions.identifiers import format_id
from firmario.functions.values import MONEY_TYPE, label, number
from firmario.operators.joins import skew_join


def with_registry_id(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``cnpj`` and ``cnpj_formatado`` from the three key columns; check digits are not verified."""
    return df.withColumns({"cnpj": F.concat(*key), "cnpj_formatado": format_id(*key)})


def with_decimal(
    df: DataFrame, name: str, column: str, decimal_mark: str = ","
) -> DataFrame:
    """Add an amount parsed from text to two decimal places; non-numeric text becomes null."""
    return df.withColumn(name, number(column, MONEY_TYPE, decimal_mark))


def with_flags(df: DataFrame, flags: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add boolean columns, given as ``name: (column, code that means true)``; nulls are preserved."""
    return df.withColumns(
        {name: F.col(column) == code for name, (column, code) in flags.items()}
    )


def with_labels(
    df: DataFrame, mappings: Mapping[str, tuple[str, Mapping[str, str]]]
) -> DataFrame:
    """Add labels for codes without a lookup table, given as ``name: (column, labels by code)``."""
    return df.withColumns(
        {name: label(column, labels) for name, (column, labels) in mappings.items()}
    )


def decode_lookups(
    df: DataFrame, lookups: Mapping[str, tuple[str, DataFrame]]
) -> DataFrame:
    """Add labels from lookup tables, given as ``name: (column, table of unique code and label)``.

    Rows with a null or unmatched code are kept with a null label. Lookup tables are broadcast if small enough.
    """
    for name, (column, lookup) in lookups.items():
        df = skew_join(df, lookup.toDF(column, name), [column], "left")
    return df
