"""Companies, establishments and partners bucketed by company key for shuffle-free joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.operators.frames import literal_frame
from firmario.register import COMPANY_KEY, read_table
from firmario.session import run_concurrently
from firmario.sizing import input_bytes
from firmario.sources.catalog import ensure_database, open_bucketed, write_bucketed
from firmario.sources.tables import table_path, write_parquet
from firmario.sources.versions import current_version, new_version
from firmario.workspace import new_output_path

DATABASE = "register_by_company"
BYTES_PER_BUCKET = 256 << 20
# Sort order within each file. Clustering establishments by municipality lets filters on it skip most Parquet pages.
SORT_COLUMNS = {
    "empresas": [COMPANY_KEY],
    "estabelecimentos": ["municipio", COMPANY_KEY],
    "socios": [COMPANY_KEY],
}


def write_company_store(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Publish a full version of the three tables, with a shared bucket count sized for the largest."""
    n_buckets = max(
        spark.sparkContext.defaultParallelism,
        max(map(input_bytes, tables.values())) // BYTES_PER_BUCKET,
    )
    ensure_database(spark, DATABASE, folder)
    with new_version(spark, folder) as version:

        def write_table(name: str) -> None:
            write_bucketed(
                tables[name],
                DATABASE,
                table_path(version, name),
                COMPANY_KEY,
                n_buckets,
                SORT_COLUMNS[name],
            )

        run_concurrently(spark, write_table, SORT_COLUMNS)
        write_parquet(
            literal_frame(spark, [(n_buckets,)], "n_buckets INT"),
            table_path(version, "bucketing"),
        )


def open_company_store(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the current version of the three bucketed tables, keyed by name.

    Joins run one task per bucket, so all rows of a company go to the same task.
    """
    version = current_version(spark, folder)
    n_buckets = spark.read.parquet(table_path(version, "bucketing")).first().n_buckets
    ensure_database(spark, DATABASE, folder)
    return {
        name: open_bucketed(
            spark, DATABASE, table_path(version, name), COMPANY_KEY, n_buckets
        )
        for name in SORT_COLUMNS
    }


def store_register_by_company(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the company store and count establishments, companies and partners per municipality and legal form.

    ``n_pairs`` is the row count of a left join from establishments to companies. Each table is pre-aggregated
    by company, so duplicate keys multiply counts instead of fanning out rows, and large companies do not skew
    the join.
    """
    folder = output or new_output_path(spark, "by-company")
    write_company_store(
        spark,
        {name: read_table(spark, data_dir, name) for name in SORT_COLUMNS},
        folder,
    )
    bucketed_tables = open_company_store(spark, folder)

    def count_by_company(name: str, *group_columns: str) -> DataFrame:
        return (
            bucketed_tables[name]
            .groupBy(COMPANY_KEY, *group_columns)
            .agg(F.count("*").alias(name))
        )

    return (
        count_by_company("estabelecimentos", "municipio")
        .join(count_by_company("empresas", "natureza_juridica"), COMPANY_KEY, "left")
        .join(count_by_company("socios"), COMPANY_KEY, "left")
        .groupBy("municipio", "natureza_juridica")
        .agg(
            F.sum(F.col("estabelecimentos") * F.coalesce("empresas", F.lit(1))).alias(
                "n_pairs"
            ),
            F.count(COMPANY_KEY).alias("n_companies"),
            F.sum(F.coalesce("socios", F.lit(0))).alias("n_partners"),
        )
    )


JOBS = [store_register_by_company]
