"""Read and write flat Parquet and CSV tables. Each writer overwrites its output and returns the written table.

An existing table stays in place until its replacement is fully written, and is then archived in the sibling
``_superseded`` folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmario.layout import Dialect
from firmario.session import run_concurrently
from firmario.sources import paths
from firmario.workspace import new_output_path

# A multiline CSV file is not splittable and is read by a single task, so cap the number of rows per file.
CSV_ROWS_PER_FILE = 500_000
SUPERSEDED_FOLDER = "_superseded"
# Spark reads a quoted empty field as null unless nullValue is set to something else; this never occurs in text.
_NONCHARACTER_SENTINEL = chr(0xFFFF)


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of the named table in a folder."""
    return paths.join(folder, f"{name}.{file_format}")


def output_table_path(
    spark: SparkSession, output: str | None, name: str, file_format: str = "parquet"
) -> str:
    """Return a table path inside the job's output folder, so a write leaves the folder's other contents intact."""
    return table_path(output or new_output_path(spark, name), name, file_format)


def scan_parquet(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Read a folder's named ``*.parquet`` tables with their stored schemas. Defaults to all, sorted by name."""
    if names is None:
        children = paths.list_child_names(spark, folder)
        names = [
            child.removesuffix(".parquet")
            for child in children
            if child.endswith(".parquet")
        ]
    tables = run_concurrently(
        spark, lambda name: spark.read.parquet(table_path(folder, name)), names
    )
    return dict(zip(names, tables))


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Replace ``path`` with the folder written by ``write_fn``. A failed write leaves existing data intact."""
    if not paths.exists(spark, path):
        write_fn(path)
        return
    parent, _, name = paths.absolute(spark, path).rpartition("/")
    staging = paths.TemporaryFolder(spark, parent)
    try:
        write_fn(paths.join(staging.path, name))
        paths.make_folder(spark, paths.join(parent, SUPERSEDED_FOLDER))
        paths.rename(
            spark,
            path,
            paths.join(parent, SUPERSEDED_FOLDER, f"{name}-{uuid.uuid4().hex}"),
        )
        paths.rename(spark, paths.join(staging.path, name), path)
    finally:
        staging.remove()


def write_parquet(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite a Parquet table."""
    replace_folder(
        df.sparkSession,
        path,
        df.write.options(**options).option(paths.SUCCESS_MARKER_OPTION, "true").parquet,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_clustered(
    df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str]
) -> DataFrame:
    """Overwrite a Parquet table, partitioned by a string column and sorted within each file.

    This enables partition pruning on that column and row group skipping on the sort columns. Range
    partitioning spreads a skewed value across many files. An empty partition value is stored as null.
    """
    sort_cols = [partition_by, *sort_by]
    columns = {
        partition_by: F.nullif(partition_by, F.lit("")),
        "_split": F.spark_partition_id(),
    }
    partitioned_df = (
        df.withColumns(columns).repartitionByRange(*sort_cols, "_split").drop("_split")
    )
    replace_folder(
        df.sparkSession,
        path,
        partitioned_df.sortWithinPartitions(*sort_cols)
        .write.partitionBy(partition_by)
        .parquet,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _csv_options(dialect: Dialect) -> dict[str, str]:
    return {
        "sep": dialect.separator,
        "quote": dialect.quote,
        "escape": dialect.quote,
        "encoding": dialect.charset,
        "lineSep": dialect.line_end,
    }


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect,
    header: bool = True,
) -> DataFrame:
    """Read CSV, matching columns by position. Unquoted empty fields are null; quoted ones are empty strings."""
    options = {
        "multiLine": True,
        "nullValue": _NONCHARACTER_SENTINEL,
        "mode": "FAILFAST",
        **_csv_options(dialect),
    }
    return spark.read.csv(path, schema, header=header, **options)


def write_csv(df: DataFrame, path: str, dialect: Dialect) -> DataFrame:
    """Overwrite a CSV table, with a header in each file. Unencodable characters are written as ``?``."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.write.option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
    replace_folder(
        df.sparkSession,
        path,
        partial(writer.csv, header=True, **whitespace_options, **_csv_options(dialect)),
    )
    return scan_csv(df.sparkSession, path, df.schema, dialect)
