"""Publish the relational register as one version: ten tables, their quarantine tables, name index and statistics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.sql import register_sql_functions
from firmario.functions.text import trigrams
from firmario.layout import Layout, TableLayout
from firmario.operators.constraints import split_valid_rows
from firmario.operators.frames import union_all
from firmario.operators.joins import skew_join
from firmario.operators.profiling import estimate_columns
from firmario.operators.search import DEFAULT_THRESHOLD
from firmario.plans.name_search import NameIndex, best_contacts
from firmario.plans.relational import (
    DEFAULT_DATABASE,
    clustered,
    open_raw_tables,
    to_relational,
    with_declared_names,
)
from firmario.register import COMPANY_KEY, ESTABLISHMENT_KEY, REGISTER
from firmario.session import run_concurrently
from firmario.sources import paths
from firmario.sources.catalog import attach_table, ensure_database
from firmario.sources.tables import scan_parquet, table_path, write_parquet
from firmario.sources.versions import current_version, new_version
from firmario.workspace import new_output_path, scratch_scope

# Maps each name index field to its relational table and column.
INDEXED_NAMES = {
    "razao_social": ("empresas", "razao_social"),
    "nome_fantasia": ("estabelecimentos", "nome_fantasia"),
    "nome_do_socio": ("socios", "nome"),
}


def _store_table(raw_df: DataFrame, table: TableLayout, version_dir: str) -> DataFrame:
    name = table.relational_name
    valid_df, invalid_df = split_valid_rows(
        with_declared_names(raw_df, table), table.key, table.limits
    )
    write_parquet(invalid_df, table_path(paths.join(version_dir, "quarantine"), name))
    return write_parquet(
        clustered(to_relational(valid_df, table), table),
        table_path(paths.join(version_dir, "tables"), name),
    )


class PublishedRegister:
    """A register pinned to the folder's current version at construction time; later loads do not affect it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.version = current_version(spark, folder)

    @classmethod
    def load(
        cls, raw_tables: Mapping[str, DataFrame], folder: str, layout: Layout = REGISTER
    ) -> PublishedRegister:
        """Publish the valid raw rows with an index and statistics; readers see the old version until this completes.

        Rows with a null key or a value over its length limit are quarantined, as are all rows of a key with
        conflicting values. For exact duplicates in a keyed table, one row is kept and the rest are quarantined.
        """
        spark = next(iter(raw_tables.values())).sparkSession
        with new_version(spark, folder) as version_dir, scratch_scope(spark):
            layouts = list(layout.tables.values())
            loaded = run_concurrently(
                spark,
                lambda table: _store_table(raw_tables[table.name], table, version_dir),
                layouts,
            )
            tables = {table.relational_name: df for table, df in zip(layouts, loaded)}
            names = union_all(
                tables[table].select(
                    F.lit(field).alias("target_field"),
                    COMPANY_KEY,
                    F.col(column).alias("name"),
                )
                for field, (table, column) in INDEXED_NAMES.items()
            )
            NameIndex.build(
                names.dropna(subset="name"), paths.join(version_dir, "names")
            )
            write_parquet(
                estimate_columns(tables), table_path(version_dir, "statistics")
            )
        return cls(spark, folder)

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """The loaded tables, keyed by relational name."""
        return scan_parquet(self.spark, paths.join(self.version, "tables"))

    @cached_property
    def quarantines(self) -> dict[str, DataFrame]:
        """The quarantined raw rows of each table, with their rejection ``reason``."""
        return scan_parquet(self.spark, paths.join(self.version, "quarantine"))

    @cached_property
    def names(self) -> NameIndex:
        """The trigram index of legal, trade and partner names."""
        return NameIndex.open(self.spark, paths.join(self.version, "names"))

    @cached_property
    def statistics(self) -> DataFrame:
        """Row, null and approximate distinct counts per table and column."""
        return self.spark.read.parquet(table_path(self.version, "statistics"))

    def attach(self, database: str = DEFAULT_DATABASE) -> None:
        """Register the tables and the ``similarity`` SQL function in this session's catalog."""
        ensure_database(self.spark, database, self.folder)
        register_sql_functions(self.spark)
        for name, df in self.tables.items():
            attach_table(
                self.spark,
                database,
                name,
                table_path(paths.join(self.version, "tables"), name),
                df.schema,
            )


def indexed_trigrams(index: NameIndex) -> DataFrame:
    """Return partial ``(target_field, count)`` rows that sum to the total of each indexed row's distinct trigram count.

    The postings already cover one row per entry, so trigrams are recomputed only for entries with duplicate rows.
    """
    extra_count = ((F.col("n_rows") - 1) * F.size(trigrams("name"))).alias("count")
    duplicate_counts = index.entries.filter("n_rows > 1").select(
        "target_field", extra_count
    )
    return index.terms.select("target_field", "count").union(duplicate_counts)


def publish_relational_register(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    query: str = "ACADEMIA SMART FIT",
    k: int = 10,
) -> DataFrame:
    """Publish the ten relational tables with their indexes, run a sample search, and return summary counts.

    The counts cover loaded and quarantined rows, the trigrams indexed for the rows of each name column, and
    the establishments matching the search. The top ``k`` contacts are written to ``best_contacts``.
    """
    folder = output or new_output_path(spark, "register")
    register = PublishedRegister.load(open_raw_tables(spark, data_dir), folder)
    companies = register.tables["empresas"].select(COMPANY_KEY, "razao_social")
    companies = register.names.resembling_companies(companies, query, DEFAULT_THRESHOLD)
    contacts = register.tables["estabelecimentos"].select(
        *ESTABLISHMENT_KEY, "telefone1", "email"
    )
    write_parquet(
        best_contacts(companies, contacts, query, k, DEFAULT_THRESHOLD),
        table_path(folder, "best_contacts"),
    )

    def count_rows(stage: str, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        return [
            df.agg(F.lit(stage), F.lit(name), F.count("*"))
            for name, df in tables.items()
        ]

    trigram_counts = indexed_trigrams(register.names)
    trigram_sums = [
        F.sum(F.when(F.col("target_field") == field, F.col("count"))).alias(column)
        for field, (_, column) in INDEXED_NAMES.items()
    ]
    index_counts = (
        trigram_counts.agg(F.lit("indexed").alias("stage"), *trigram_sums)
        .fillna(0)
        .unpivot("stage", None, "item", "n")
    )
    matches = skew_join(contacts, companies.select(COMPANY_KEY), [COMPANY_KEY], "semi")
    row_counts = count_rows("loaded", register.tables) + count_rows(
        "quarantined", register.quarantines
    )
    return union_all(
        df.toDF("stage", "item", "n")
        for df in [*row_counts, index_counts, *count_rows("search", {query: matches})]
    )


JOBS = [publish_relational_register]
