"""Layout, keys, codes, schemas and table readers for the company register."""

from __future__ import annotations

from datetime import date
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.layout import Layout
from firmario.sources import paths

REGISTER = Layout.from_file(resources.files("firmario") / "register.yaml")
MAIN_TABLES = [name for name, table in REGISTER.tables.items() if not table.is_lookup]
CODE_LISTS = [name for name, table in REGISTER.tables.items() if table.is_lookup]

COMPANY_KEY = "cnpj_basico"
ESTABLISHMENT_KEY = ["cnpj_basico", "cnpj_ordem", "cnpj_dv"]
ESTABLISHMENT_VALUES = REGISTER.tables["estabelecimentos"].column_names[
    len(ESTABLISHMENT_KEY) :
]

# Snapshot date of the register; any later date in the data is invalid.
AS_OF = date(2025, 11, 30)

# Codes for registration status, establishment type, partner type and tax regime option.
ACTIVE, SUSPENDED, CLOSED = "02", "03", "08"
HEAD_OFFICE, BRANCH = "1", "2"
COMPANY_PARTNER, PERSON_PARTNER = "1", "2"
OPTED_IN = "S"

# Default labels for codes that have no lookup table, keyed by column.
LABELS = {
    "porte_da_empresa": {"01": "Micro Empresa"},
    "situacao_cadastral": {"02": "Ativa"},
    "identificador_de_socio": {"2": "Pessoa Física"},
}


def _raw_schema_ddl(table_name: str) -> str:
    return ", ".join(
        f"{name} STRING" for name in REGISTER.tables[table_name].column_names
    )


SCHEMAS = {
    **{table: _raw_schema_ddl(table) for table in REGISTER.tables},
    "socios": f"{_raw_schema_ddl('socios')}, source_file STRING, source_row BIGINT",
    "code_lists": "list_name STRING, codigo STRING, descricao STRING",
    "archives": "path STRING, modified_at TIMESTAMP_NTZ, content BINARY",
    "company_lines": "line_id BIGINT, line STRING",
    "estabelecimentos_monthly": (
        f"delivery_id BIGINT, snapshot STRING, received_at TIMESTAMP_NTZ, {_raw_schema_ddl('estabelecimentos')}"
    ),
    "listing_pages": "url STRING, source_name STRING, base_url STRING, html STRING",
    "file_sizes": "location STRING, size_bytes BIGINT",
    "saved_searches": "search_id BIGINT, kind STRING, target_field STRING, query_text STRING",
    "match_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, typed_id STRING, typed_name STRING, "
        "municipio STRING, confirmed_cnpj_basico STRING"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        paths.join(data_dir, f"{name}.parquet")
    )


def read_main_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw columns of the company, establishment, partner and tax regime tables, keyed by table name."""
    return {
        name: read_table(spark, data_dir, name).selectExpr(
            *REGISTER.tables[name].column_names
        )
        for name in MAIN_TABLES
    }


def has_stacked_code_lists(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the lookup tables are stored in a single ``code_lists`` table rather than separately."""
    return paths.exists(spark, paths.join(data_dir, "code_lists.parquet"))


def read_code_lists(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the six ``(codigo, descricao)`` lookup tables from either storage layout, keyed by name."""
    if not has_stacked_code_lists(spark, data_dir):
        lookups = {
            name: spark.read.parquet(paths.join(data_dir, f"{name}.parquet"))
            for name in CODE_LISTS
        }
        return {name: df.toDF("codigo", "descricao") for name, df in lookups.items()}
    stacked_df = read_table(spark, data_dir, "code_lists")
    return {
        name: stacked_df.filter(F.col("list_name") == name).drop("list_name")
        for name in CODE_LISTS
    }


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any of the register's ten main or lookup tables by name."""
    return (
        read_code_lists(spark, data_dir)[name]
        if name in CODE_LISTS
        else read_table(spark, data_dir, name)
    )


def is_active() -> Column:
    """Return a predicate that matches active establishments."""
    return F.col("situacao_cadastral") == ACTIVE


def is_head_office() -> Column:
    """Return a predicate that matches head office establishments."""
    return F.col("identificador_matriz_filial") == HEAD_OFFICE


def division() -> Column:
    """Return the two-digit CNAE division (sector) of an establishment's primary activity."""
    return F.substring("cnae_fiscal_principal", 1, 2)


def legal_names(companies: DataFrame) -> DataFrame:
    """Return one legal name per non-null company key, taking the maximum name for duplicate keys."""
    keyed_df = companies.dropna(subset=COMPANY_KEY)
    return keyed_df.groupBy(COMPANY_KEY).agg(
        F.max("razao_social").alias("razao_social")
    )
