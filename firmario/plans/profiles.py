"""Data profiling of the consolidated tables: sizes, column statistics, previews and frequent values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmario.operators import profiling
from firmario.register import (
    CODE_LISTS,
    MAIN_TABLES,
    has_stacked_code_lists,
    read_main_tables,
    read_table,
)
from firmario.sources.tables import output_table_path, write_parquet

# The establishment columns that users filter and join on.
SEARCHED_COLUMNS = [
    "cnpj_basico",
    "nome_fantasia",
    "situacao_cadastral",
    "cnae_fiscal_principal",
    "uf",
    "municipio",
    "telefone1",
    "correio_eletronico",
]


def profile_output_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and size on disk of each of the register's Parquet tables."""
    lookup_tables = (
        ["code_lists"] if has_stacked_code_lists(spark, data_dir) else CODE_LISTS
    )
    return profiling.profile_tables(
        spark, data_dir, sorted(MAIN_TABLES + lookup_tables)
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, type, null count, exact distinct count and maximum length of every main table column."""
    return profiling.profile_columns(read_main_tables(spark, data_dir))


def preview_tables(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the first ``n`` records of each main table as column-value pairs."""
    tables = read_main_tables(spark, data_dir)
    return profiling.for_each_table(
        {name: profiling.preview(df, n) for name, df in tables.items()}
    )


def approx_column_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write null counts and approximate distinct counts for every column; cheap enough to run on every load."""
    statistics = profiling.estimate_columns(read_main_tables(spark, data_dir))
    return write_parquet(
        statistics, output_table_path(spark, output, "column_statistics")
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find frequent values in the commonly queried establishment columns to reveal skew and placeholders."""
    establishments = read_table(spark, data_dir, "estabelecimentos").select(
        *SEARCHED_COLUMNS
    )
    return profiling.frequent_values({"estabelecimentos": establishments}, share).drop(
        "table_name"
    )


JOBS = [
    profile_output_tables,
    profile_columns,
    preview_tables,
    approx_column_statistics,
    approx_frequent_values,
]
