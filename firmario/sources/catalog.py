"""Catalog tables for SQL queries. All state is stored in their directories, so any session can register them."""

from __future__ import annotations

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmario.sources import paths
from firmario.sources.tables import write_parquet
from firmario.sources.versions import current_version, new_version


def _location_clause(spark: SparkSession, folder: str) -> str:
    return (
        "LOCATION '"
        + paths.absolute(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )


def ensure_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create a database at the given location if it does not already exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` {_location_clause(spark, folder)}"
    )


def attach_table(
    spark: SparkSession,
    database: str,
    name: str,
    folder: str,
    schema: StructType | None = None,
) -> None:
    """Register a Parquet directory as an external table, or update the location of an existing table."""
    table = f"`{database}`.`{name}`"
    schema = schema or spark.read.parquet(folder).schema
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(
            table, paths.absolute(spark, folder), "parquet", schema
        )
    elif spark.table(table).schema.simpleString() != schema.simpleString():
        raise ValueError(f"{table} has other columns than the new data; drop it first")
    else:
        spark.sql(f"ALTER TABLE {table} SET {_location_clause(spark, folder)}")


def publish_table(df: DataFrame, database: str, name: str, folder: str) -> None:
    """Atomically replace a catalog table by writing a new version and then switching the table's location."""
    with new_version(df.sparkSession, paths.join(folder, name)) as version_dir:
        written_df = write_parquet(df, paths.join(version_dir, "rows"))
    attach_table(
        df.sparkSession,
        database,
        name,
        paths.join(version_dir, "rows"),
        written_df.schema,
    )


def attach_published_tables(spark: SparkSession, database: str, folder: str) -> None:
    """Register the current version of every table that :func:`publish_table` wrote under ``folder``."""
    ensure_database(spark, database, folder)
    for name in paths.list_child_names(spark, folder):
        with suppress(FileNotFoundError):
            attach_table(
                spark,
                database,
                name,
                paths.join(current_version(spark, paths.join(folder, name)), "rows"),
            )


def write_bucketed(
    df: DataFrame,
    database: str,
    folder: str,
    key: str,
    n_buckets: int,
    sort_by: list[str],
) -> None:
    """Write a new Parquet directory bucketed by ``key``, splitting skewed buckets across tasks."""
    temp_table = f"`{database}`.`writing_{uuid.uuid4().hex}`"
    rebalanced_df = df.withColumn(
        "_bucket", F.pmod(F.hash(key), F.lit(n_buckets))
    ).hint("rebalance", "_bucket")
    writer = (
        rebalanced_df.drop("_bucket").write.bucketBy(n_buckets, key).sortBy(*sort_by)
    )
    # Spark only supports bucketed writes to named tables. The table is external, so dropping it keeps the files.
    writer.saveAsTable(
        temp_table, "parquet", path=paths.absolute(df.sparkSession, folder)
    )
    df.sparkSession.sql(f"DROP TABLE {temp_table}")


def open_bucketed(
    spark: SparkSession, database: str, folder: str, key: str, n_buckets: int
) -> DataFrame:
    """Read :func:`write_bucketed` output as a bucketed table, so joins and aggregations on ``key`` avoid a shuffle."""
    table = f"`{database}`.`bucketed_{uuid.uuid4().hex}`"
    schema_ddl = spark.read.parquet(folder).schema.toDDL()
    bucket_clause = f"CLUSTERED BY (`{key}`) INTO {n_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table} ({schema_ddl}) USING parquet {bucket_clause} {_location_clause(spark, folder)}"
    )
    return spark.table(table)
