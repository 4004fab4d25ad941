"""Data quality checks for constraint violations that would fail a load and for non-blocking inconsistencies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.identifiers import compute_check_digits, is_well_formed
from firmario.functions.values import any_of, parse_valid_date
from firmario.operators.constraints import (
    check_lengths,
    check_primary_key,
    missing_values,
)
from firmario.operators.frames import with_fields_evaluated_once
from firmario.operators.profiling import for_each_table
from firmario.register import (
    AS_OF,
    COMPANY_KEY,
    ESTABLISHMENT_KEY,
    REGISTER,
    is_head_office,
    read_code_lists,
    read_main_tables,
    read_table,
)

# Per table, the foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "empresas": {
        "natureza_juridica": "natureza",
        "qualificacao_do_responsavel": "qualificacoes",
    },
    "estabelecimentos": {
        COMPANY_KEY: "empresas",
        "motivo_situacao_cadastral": "motivos",
        "pais": "paises",
        "cnae_fiscal_principal": "cnaes",
        "municipio": "municipios",
    },
    "socios": {
        COMPANY_KEY: "empresas",
        "qualificacao_do_socio": "qualificacoes",
        "pais": "paises",
        "qualificacao_do_representante_legal": "qualificacoes",
    },
    "simples": {COMPANY_KEY: "empresas"},
}
# Per table, (start, end) date column pairs where the end should not precede the start.
DATE_ORDER = {
    "estabelecimentos": [("data_de_inicio_da_atividade", "data_situacao_cadastral")],
    "simples": [
        ("data_opcao_simples", "data_exclusao_simples"),
        ("data_opcao_mei", "data_exclusao_mei"),
    ],
}


def _read_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_main_tables(spark, data_dir) | read_code_lists(spark, data_dir)


def check_value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed the length limit of their relational column."""
    return for_each_table(
        {
            name: check_lengths(
                df,
                REGISTER.tables[name].limits,
                keep=[F.col(df.columns[0]).alias("record_key")],
            )
            for name, df in _read_all_tables(spark, data_dir).items()
        }
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate company and establishment keys, distinguishing exact duplicates from conflicts."""
    establishments = check_primary_key(
        read_table(spark, data_dir, "estabelecimentos"), ESTABLISHMENT_KEY
    )
    null_key_columns = {
        column: F.lit(None).cast("string") for column in ESTABLISHMENT_KEY[1:]
    }
    companies = check_primary_key(
        read_table(spark, data_dir, "empresas"), [COMPANY_KEY]
    ).withColumns(null_key_columns)
    return for_each_table({"estabelecimentos": establishments, "empresas": companies})


def orphans_and_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key violations (orphaned company keys and unknown lookup codes) and the rows affected."""
    tables = _read_all_tables(spark, data_dir)
    parent_tables = {
        parent for references in FOREIGN_KEYS.values() for parent in references.values()
    }
    parent_keys = {
        parent: tables[parent].select(*REGISTER.tables[parent].key)
        for parent in sorted(parent_tables)
    }
    return missing_values(tables, FOREIGN_KEYS, parent_keys)


def check_registry_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find establishment keys that are malformed or have incorrect check digits."""
    expected_digits = compute_check_digits(COMPANY_KEY, "cnpj_ordem").alias("dv")
    has_valid_format = F.col("is_id")
    checks = F.struct(
        is_well_formed(*ESTABLISHMENT_KEY).alias("is_id"), expected_digits
    )
    problem = F.when(has_valid_format, "wrong_digits").otherwise("malformed")
    return (
        with_fields_evaluated_once(
            read_table(spark, data_dir, "estabelecimentos"), checks
        )
        .filter(~has_valid_format | (F.col("dv") != F.col("cnpj_dv")))
        .groupBy(
            *ESTABLISHMENT_KEY,
            problem.alias("problem"),
            F.when(has_valid_format, F.col("dv")).alias("expected_dv"),
        )
        .agg(F.count("*").alias("n_rows"))
    )


def check_head_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that do not have exactly one head office."""
    establishments = read_table(spark, data_dir, "estabelecimentos").dropna(
        subset=[COMPANY_KEY, "cnpj_ordem"]
    )
    establishments = establishments.groupBy(COMPANY_KEY, "cnpj_ordem").agg(
        F.bool_or(is_head_office()).alias("is_head")
    )
    counts = establishments.groupBy(COMPANY_KEY).agg(
        F.count("*").alias("n_establishments"),
        F.count_if("is_head").alias("n_head_offices"),
    )
    companies = (
        read_table(spark, data_dir, "empresas").select(COMPANY_KEY).dropna().distinct()
    )
    return (
        companies.join(counts, COMPANY_KEY, "left")
        .fillna(0)
        .filter(F.col("n_head_offices") != 1)
    )


def check_date_order(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find rows whose valid dates are out of order, such as a closure date before the start date.

    Establishment rows are identified by their full key, and tax regime rows by the company key only.
    """

    def find_violations(df: DataFrame, date_pairs: list[tuple[str, str]]) -> DataFrame:
        checks = [
            F.struct(
                F.lit(end).alias("column_name"),
                parse_valid_date(end, as_of).alias("stated_on"),
                parse_valid_date(start, as_of).alias("not_before"),
            )
            for start, end in date_pairs
        ]
        candidates = df.filter(
            any_of(F.col(end) < F.col(start) for start, end in date_pairs)
        )
        key_columns = [
            name if name in df.columns else F.lit(None).cast("string").alias(name)
            for name in ESTABLISHMENT_KEY
        ]
        return candidates.select(*key_columns, F.inline(F.array(*checks))).filter(
            "stated_on < not_before"
        )

    tables = read_main_tables(spark, data_dir)
    return for_each_table(
        {
            name: find_violations(tables[name], date_pairs)
            for name, date_pairs in DATE_ORDER.items()
        }
    )


JOBS = [
    check_value_lengths,
    check_primary_keys,
    orphans_and_unknown_codes,
    check_registry_digits,
    check_head_offices,
    check_date_order,
]
