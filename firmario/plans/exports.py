"""Export the register to external systems and query-optimized layouts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.text import split_comma_list
from firmario.layout import ORIGIN_COLUMNS, TableLayout
from firmario.operators.constraints import (
    check_lengths,
    exceeds_limits,
    rename_by_position,
    split_valid_rows,
)
from firmario.operators.decoding import decode_lookups
from firmario.operators.joins import skew_join
from firmario.operators.profiling import column_totals
from firmario.plans.directory import lookup_legal_names, read_company_names
from firmario.plans.relational import (
    open_raw_tables,
    to_relational,
    with_declared_names,
)
from firmario.register import (
    COMPANY_KEY,
    ESTABLISHMENT_KEY,
    REGISTER,
    is_active,
    read_code_lists,
    read_raw_table,
    read_table,
)
from firmario.reporting import report_problems
from firmario.session import is_local, run_concurrently
from firmario.sizing import ensure_parallelism
from firmario.sources.jdbc import scan_jdbc, write_jdbc
from firmario.sources.tables import (
    output_table_path,
    table_path,
    write_clustered,
    write_csv,
    write_parquet,
)
from firmario.workspace import materialize, materialize_if_large, new_output_path

JDBC_URL_SETTING = "spark.firmario.jdbc.url"
# In-memory database in the driver JVM, for testing an export without a server.
EMBEDDED_DATABASE = "jdbc:derby:memory:firmario;create=true"
# Secondary indexes per exported table. The company key needs none where it is the primary key's leading column.
DATABASE_INDEXES = {
    "empresas": [["natureza_juridica"]],
    "estabelecimentos": [
        ["cnae_principal"],
        ["uf"],
        ["situacao_cadastral"],
        ["municipio"],
        ["uf", "situacao_cadastral", "cnae_principal"],
    ],
    "socios": [[COMPANY_KEY]],
}
# Codes and company keys are digit strings, so these boundaries range-partition a table for parallel reads.
_KEY_RANGE_BOUNDARIES = list("123456789")


def export_and_reload_csv(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "estabelecimentos",
    output: str | None = None,
) -> DataFrame:
    """Write a table as CSV for a bulk loader, then read it back as the loader would.

    Columns are mapped by position to their relational names. Nulls remain distinct from empty strings.
    """
    df = ensure_parallelism(
        read_raw_table(spark, data_dir, table_name).drop(*ORIGIN_COLUMNS)
    )
    reloaded = write_csv(
        df, output_table_path(spark, output, table_name, "csv"), REGISTER.dialect
    )
    return rename_by_position(reloaded, REGISTER.tables[table_name].relational_names)


def _database_url(spark: SparkSession) -> str:
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if url is None and not is_local(spark):
        raise ValueError(
            f"Pass a JDBC url or set {JDBC_URL_SETTING}; executors share no embedded database"
        )
    return url or EMBEDDED_DATABASE


def export_to_relational_database(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "simples",
    url: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Overwrite an external database table with a register table, then read it back.

    Rows that exceed a column length limit are rejected and reported in ``output``. If no JDBC URL is set,
    a local session falls back to an embedded database.
    """
    table = REGISTER.tables[table_name]
    url = url or _database_url(spark)
    df = to_relational(read_raw_table(spark, data_dir, table_name), table)
    limits = table.relational_limits

    rejected_path = output_table_path(spark, output, "left_out")
    rejected = write_parquet(
        check_lengths(df, limits, keep=table.relational_key), rejected_path
    )
    report_problems("Row left out of the export", rejected, rejected_path)

    # After filtering, only trailing spaces can exceed a limit, so truncation is safe.
    truncated_columns = {
        column: F.substring(column, 1, limit) for column, limit in limits.items()
    }
    valid = ensure_parallelism(
        df.filter(~exceeds_limits(limits)).withColumns(truncated_columns)
    )
    write_jdbc(valid, url, table.relational_name, table.relational_key, limits)
    return scan_jdbc(
        spark,
        url,
        table.relational_name,
        table.relational_names[0],
        _KEY_RANGE_BOUNDARIES,
    )


def _split_valid_and_rejected(
    raw_df: DataFrame, table: TableLayout
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows and rejected rows with a ``reason``, ignoring trailing spaces in keys as the database does."""
    df = with_declared_names(raw_df, table)
    trimmed_columns = {
        name: F.substr(
            name, F.lit(1), F.greatest(F.length(F.rtrim(name)), F.lit(limit))
        )
        for name, limit in table.limits.items()
    }
    keys = {f"_{name}": F.rtrim(name) for name in table.key}
    # Materialize first: filtering on this many computed columns makes query optimization extremely slow.
    valid, rejected = split_valid_rows(
        materialize(df.withColumns(trimmed_columns | keys)), list(keys), table.limits
    )
    return to_relational(valid.drop(*keys), table), rejected.drop(*keys)


def _read_database_table(
    spark: SparkSession, url: str, table: TableLayout
) -> DataFrame:
    """Read a database table, excluding its serial ID column."""
    columns = table.relational_names
    return scan_jdbc(
        spark, url, table.relational_name, columns[0], _KEY_RANGE_BOUNDARIES
    ).select(*columns)


def export_register_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Overwrite all ten tables in an external database, lookups first, and return control totals for the loaded data.

    Rejects rows with a null key or a value over its length limit, extra copies of duplicate rows, and all rows
    that conflict on a key. Rejected rows are written to ``output`` per table and counted in ``n_left_out``.
    """
    url, folder = url or _database_url(spark), output or new_output_path(
        spark, "left-out"
    )
    raw_tables = open_raw_tables(spark, data_dir)
    rejected_counts = {}

    def export_table(table: TableLayout) -> None:
        name = table.relational_name
        rejected_path = table_path(folder, f"{table.relational_name}_left_out")
        valid, rejected = _split_valid_and_rejected(raw_tables[table.name], table)
        rejected = write_parquet(rejected, rejected_path)
        report_problems(
            f"Row left out of {name}",
            rejected.select(table.column_names[0], "reason"),
            rejected_path,
        )
        rejected_counts[name] = rejected.count()
        write_jdbc(
            valid,
            url,
            name,
            table.relational_key,
            table.relational_limits,
            DATABASE_INDEXES.get(name, []),
        )

    for is_lookup in (True, False):
        run_concurrently(
            spark,
            export_table,
            [
                table
                for table in REGISTER.tables.values()
                if table.is_lookup == is_lookup
            ],
        )
    loaded = {
        table.relational_name: _read_database_table(spark, url, table)
        for table in REGISTER.tables.values()
    }
    rejected_by_table = F.map_from_arrays(
        F.lit(list(rejected_counts)), F.lit(list(rejected_counts.values()))
    )
    rejected_count = (
        rejected_by_table[F.col("table_name")].cast("long").alias("n_left_out")
    )
    return column_totals(loaded).select(
        "table_name", "column_name", rejected_count, "n_rows", "n_nulls", "n_chars"
    )


def write_clustered_establishments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write establishments clustered for data skipping on state, status and activity, and return a summary."""
    clustered = write_clustered(
        read_table(spark, data_dir, "estabelecimentos"),
        output_table_path(spark, output, "estabelecimentos_by_state"),
        partition_by="uf",
        sort_by=["situacao_cadastral", "cnae_fiscal_principal", COMPANY_KEY],
    )
    return clustered.groupBy("uf", "situacao_cadastral").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(COMPANY_KEY).alias("n_companies"),
        F.min("cnae_fiscal_principal").alias("min_activity"),
        F.max("cnae_fiscal_principal").alias("max_activity"),
    )


def prospect_list(
    spark: SparkSession,
    data_dir: str,
    state: str = "SP",
    activity: str = "6201501",
    output: str | None = None,
) -> DataFrame:
    """Export a CSV of email contacts for a state's active establishments with the given main or secondary activity."""
    is_main = F.col("cnae_fiscal_principal").eqNullSafe(activity)
    prospects = materialize_if_large(
        read_table(spark, data_dir, "estabelecimentos")
        .filter(
            (F.col("uf") == state)
            & is_active()
            & F.col("correio_eletronico").contains("@")
        )
        .filter(
            is_main
            | F.array_contains(split_comma_list("cnae_fiscal_secundaria"), activity)
        )
        .dropna(subset=ESTABLISHMENT_KEY)
        .select(
            COMPANY_KEY,
            F.concat(*ESTABLISHMENT_KEY).alias("cnpj"),
            F.lower(F.trim("correio_eletronico")).alias("email"),
            "municipio",
            is_main.alias("is_main"),
        )
    )
    legal_names = lookup_legal_names(prospects, read_company_names(spark, data_dir))
    municipality_lookup = {
        "municipio_nome": ("municipio", read_code_lists(spark, data_dir)["municipios"])
    }
    contacts = decode_lookups(
        skew_join(prospects, legal_names, [COMPANY_KEY]), municipality_lookup
    )
    contacts = contacts.select(
        "cnpj", "razao_social", "email", "municipio_nome", "is_main"
    ).distinct()
    dialect = replace(REGISTER.dialect, encoding="utf-8")
    return write_csv(
        contacts, output_table_path(spark, output, "prospects", "csv"), dialect
    )


JOBS = [
    export_and_reload_csv,
    export_to_relational_database,
    write_clustered_establishments,
    prospect_list,
]
