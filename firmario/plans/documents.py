"""Build, export, load and profile a collection with one nested document per company."""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources
from pathlib import Path

import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmario.functions.values import label, number
from firmario.operators.decoding import decode_lookups, with_flags, with_registry_id
from firmario.operators.nesting import (
    DOCUMENT_ID,
    MAX_ELEMENTS,
    PART,
    explode_parts,
    element_count,
    nest_children,
    nest_in_parts,
    find_oversized_parents,
    validate_document_size,
    with_part_count,
)
from firmario.operators.profiling import collection_stats
from firmario.operators.ranking import greatest_per_key
from firmario.plans.directory import HEAD_OFFICE_FLAG, TAX_REGIME_FLAGS
from firmario.register import (
    COMPANY_KEY,
    ESTABLISHMENT_KEY,
    LABELS,
    read_code_lists,
    read_main_tables,
    read_table,
)
from firmario.sources import paths
from firmario.sources.json_lines import (
    load_documents,
    prune_schema,
    read_documents,
    scan_lines,
    write_jsonl,
)
from firmario.sources.tables import output_table_path, table_path
from firmario.sources.versions import current_version, has_versions
from firmario.workspace import new_output_path

_CODE_STRUCT_TYPE = "STRUCT<codigo: STRING, descricao: STRING>"
DOCUMENT_SCHEMA = f"""
    _id STRING, cnpj_basico STRING, razao_social STRING,
    natureza_juridica {_CODE_STRUCT_TYPE}, capital_social DECIMAL(20,2), porte {_CODE_STRUCT_TYPE},
    estabelecimentos ARRAY<STRUCT<
        cnpj: STRING, cnpj_formatado: STRING, matriz: BOOLEAN, nome_fantasia: STRING,
        situacao_cadastral: {_CODE_STRUCT_TYPE},
        endereco: STRUCT<uf: STRING, municipio: STRUCT<codigo: STRING, nome: STRING>>,
        contato: STRUCT<email: STRING>, cnae_principal: {_CODE_STRUCT_TYPE}>>,
    socios ARRAY<STRUCT<nome: STRING, tipo: {_CODE_STRUCT_TYPE}>>,
    simples STRUCT<optante_simples: BOOLEAN, optante_mei: BOOLEAN>
"""

DOCUMENT_TABLE = "documents"

Labels = Mapping[str, Mapping[str, str]]


def read_labels(file: str | Path | None = None) -> Labels:
    """Read labels by column and code from a YAML file, defaulting to the full lists in ``document_labels.yaml``."""
    source = (
        Path(file) if file else resources.files(__package__) / "document_labels.yaml"
    )
    # BaseLoader reads every value as a string, so an unquoted code such as 08 keeps its leading zero.
    overrides = yaml.load(source.read_text(encoding="utf-8"), yaml.BaseLoader)
    if unknown_columns := overrides.keys() - LABELS.keys():
        raise ValueError(
            f"Only {sorted(LABELS)} have labels, not {sorted(unknown_columns)}"
        )
    return LABELS | overrides


def _code_struct(code_column: str, description: Column) -> Column:
    return F.struct(F.col(code_column).alias("codigo"), description.alias("descricao"))


def _labelled_code_struct(code_column: str, labels: Labels) -> Column:
    return _code_struct(code_column, label(code_column, labels[code_column]))


def _deduplicate_lookup(lookup: DataFrame) -> DataFrame:
    """Keep one label per code, since duplicate codes in a consolidated lookup table would fan out the join."""
    return lookup.toDF("code", "label").groupBy("code").agg(F.max("label"))


def _establishment_elements(
    tables: Mapping[str, DataFrame], labels: Labels
) -> DataFrame:
    lookups = {
        "town": ("municipio", _deduplicate_lookup(tables["municipios"])),
        "activity": ("cnae_fiscal_principal", _deduplicate_lookup(tables["cnaes"])),
    }
    municipality = F.struct(
        F.col("municipio").alias("codigo"), F.col("town").alias("nome")
    )
    element = F.struct(
        "cnpj",
        "cnpj_formatado",
        "matriz",
        "nome_fantasia",
        _labelled_code_struct("situacao_cadastral", labels).alias("situacao_cadastral"),
        F.struct("uf", municipality.alias("municipio")).alias("endereco"),
        F.struct(F.col("correio_eletronico").alias("email")).alias("contato"),
        _code_struct("cnae_fiscal_principal", F.col("activity")).alias(
            "cnae_principal"
        ),
    )
    return (
        with_registry_id(tables["estabelecimentos"], ESTABLISHMENT_KEY)
        .transform(with_flags, HEAD_OFFICE_FLAG)
        .transform(decode_lookups, lookups)
        .select(COMPANY_KEY, element.alias("estabelecimentos"))
    )


def _partner_elements(tables: Mapping[str, DataFrame], labels: Labels) -> DataFrame:
    partner_type = _labelled_code_struct("identificador_de_socio", labels)
    element = F.struct(F.col("nome_do_socio").alias("nome"), partner_type.alias("tipo"))
    return tables["socios"].select(COMPANY_KEY, element.alias("socios"))


def _companies_with_tax_regimes(tables: Mapping[str, DataFrame]) -> DataFrame:
    value_columns = [
        "razao_social",
        "natureza_juridica",
        "capital_social",
        "porte_da_empresa",
    ]
    companies = (
        tables["empresas"]
        .dropna(subset=COMPANY_KEY)
        .select(COMPANY_KEY, *value_columns)
    )
    flags = with_flags(tables["simples"], TAX_REGIME_FLAGS).groupBy(COMPANY_KEY)
    tax_regimes = flags.agg(
        F.struct(*[F.max(flag).alias(flag) for flag in TAX_REGIME_FLAGS]).alias(
            "simples"
        )
    )
    return greatest_per_key(companies, [COMPANY_KEY], value_columns).join(
        tax_regimes, COMPANY_KEY, "left"
    )


def _with_children(
    tables: Mapping[str, DataFrame], labels: Labels, elements_per_part: int | None
) -> DataFrame:
    docs = _companies_with_tax_regimes(tables)
    children = [tables["estabelecimentos"], tables["socios"]]
    child_elements = _establishment_elements(tables, labels), _partner_elements(
        tables, labels
    )
    if elements_per_part is None:
        validate_document_size(tables["empresas"], children, COMPANY_KEY, MAX_ELEMENTS)
        for elements in child_elements:
            docs = docs.join(nest_children(elements, COMPANY_KEY), COMPANY_KEY, "left")
        return docs
    oversized = find_oversized_parents(children, COMPANY_KEY, elements_per_part)
    docs = explode_parts(with_part_count(docs, COMPANY_KEY, oversized))
    for elements in child_elements:
        docs = docs.join(
            nest_in_parts(elements, COMPANY_KEY, oversized), [COMPANY_KEY, PART], "left"
        )
    return docs.withColumn(PART, F.when(F.col("n_parts") > 1, F.col(PART)))


def build_documents(
    tables: Mapping[str, DataFrame],
    labels: Labels = LABELS,
    elements_per_part: int | None = None,
) -> DataFrame:
    """Build one document per company key from the raw tables, keyed by name.

    Child rows are aggregated into arrays before the join, avoiding a cross product of establishments and
    partners. Companies without children get empty arrays, and orphan rows are dropped. Companies are
    deduplicated by keeping the greatest row per key. A company too large for one row raises an error, unless
    ``elements_per_part`` is set to split large companies into numbered parts. Readers of that output must
    support multipart documents.
    """
    docs = _with_children(tables, labels, elements_per_part)
    docs = decode_lookups(
        docs,
        {"legal_form": ("natureza_juridica", _deduplicate_lookup(tables["natureza"]))},
    )
    return docs.select(
        F.col(COMPANY_KEY).alias(DOCUMENT_ID),
        COMPANY_KEY,
        "razao_social",
        _code_struct("natureza_juridica", F.col("legal_form")).alias(
            "natureza_juridica"
        ),
        number("capital_social").alias("capital_social"),
        _labelled_code_struct("porte_da_empresa", labels).alias("porte"),
        F.coalesce("estabelecimentos", F.array()).alias("estabelecimentos"),
        F.coalesce("socios", F.array()).alias("socios"),
        "simples",
        *([PART] if elements_per_part else []),
    )


def load_exported_documents(
    spark: SparkSession, export: str, output: str, in_parts: bool = False
) -> DataFrame:
    """Overwrite the collection in ``output`` from JSON Lines files; a missing export fails before any write."""
    schema = StructType.fromDDL(
        f"{DOCUMENT_SCHEMA}, {PART} INT" if in_parts else DOCUMENT_SCHEMA
    )
    key_columns = [DOCUMENT_ID, PART] if in_parts else [DOCUMENT_ID]
    documents_path = table_path(output, DOCUMENT_TABLE)
    quarantine_path = table_path(output, "quarantine")
    return load_documents(
        scan_lines(spark, export), schema, documents_path, quarantine_path, key_columns
    ).documents


def collection_folder(spark: SparkSession, folder: str) -> str:
    """Return the path of a collection's current version, or ``folder`` itself if it is unversioned."""
    return current_version(spark, folder) if has_versions(spark, folder) else folder


def read_company_documents(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    """Read the company documents in a folder, with their JSON size in ``line_bytes``.

    If the folder has a ``company_lines`` table, only ``_id`` and the given dotted paths are parsed from it.
    Otherwise, the folder is read as a loaded Parquet collection.
    """
    if paths.exists(spark, table_path(data_dir, "company_lines")):
        schema = prune_schema(
            StructType.fromDDL(DOCUMENT_SCHEMA), [DOCUMENT_ID, *fields]
        )
        return read_documents(read_table(spark, data_dir, "company_lines"), schema)
    docs = spark.read.parquet(
        table_path(collection_folder(spark, data_dir), DOCUMENT_TABLE)
    )
    return docs.withColumn(
        "line_bytes",
        F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})),
    )


def build_company_documents(
    spark: SparkSession, data_dir: str, labels_file: str | None = None
) -> DataFrame:
    """Build one nested document per company with its establishments, partners and tax regime."""
    labels = read_labels(labels_file) if labels_file else LABELS
    return build_documents(
        read_main_tables(spark, data_dir) | read_code_lists(spark, data_dir), labels
    )


def _summarize_documents(documents: DataFrame) -> DataFrame:
    counts = [
        element_count(array).alias(f"n_{array}")
        for array in ("estabelecimentos", "socios")
    ]
    return documents.select(DOCUMENT_ID, "razao_social", "capital_social", *counts)


def export_company_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    labels_file: str | None = None,
) -> DataFrame:
    """Write all company documents as JSON Lines for a document store, and return a summary of each."""
    export_path = output_table_path(spark, output, "empresas", "jsonl")
    documents = build_company_documents(spark, data_dir, labels_file)
    write_jsonl(documents, export_path)
    return _summarize_documents(
        spark.read.json(export_path, documents.schema, mode="FAILFAST")
    )


def load_company_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the document collection from ``company_lines``, and return the load status of each line."""
    output = output or new_output_path(spark, "documents")
    documents_path = table_path(output, DOCUMENT_TABLE)
    quarantine_path = table_path(output, "quarantine")
    lines = read_table(spark, data_dir, "company_lines")
    result = load_documents(
        lines, StructType.fromDDL(DOCUMENT_SCHEMA), documents_path, quarantine_path
    )
    is_loaded = F.col("status") == "loaded"
    loaded = result.outcomes.filter(is_loaded).join(
        _summarize_documents(result.documents), DOCUMENT_ID
    )
    return result.outcomes.filter(~is_loaded).unionByName(
        loaded, allowMissingColumns=True
    )


def document_collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection's document count, JSON size in bytes and nested element counts."""
    docs = read_company_documents(
        spark, data_dir, "estabelecimentos.matriz", "socios.tipo.codigo"
    )
    return collection_stats(docs, F.col("line_bytes"), ["estabelecimentos", "socios"])


def flatten_document_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode documents into one row per establishment; a company with none gets one row with ``element_no`` 0."""
    fields = {
        "cnpj": "cnpj",
        "matriz": "matriz",
        "situacao": "situacao_cadastral.codigo",
        "uf": "endereco.uf",
        "municipio_nome": "endereco.municipio.nome",
        "email": "contato.email",
        "cnae": "cnae_principal.codigo",
    }
    nested_paths = [f"estabelecimentos.{path}" for path in fields.values()]
    docs = read_company_documents(spark, data_dir, "razao_social", *nested_paths)
    exploded = docs.select(
        DOCUMENT_ID, "razao_social", F.posexplode_outer("estabelecimentos")
    )
    return exploded.select(
        DOCUMENT_ID,
        F.coalesce(F.col("pos") + 1, F.lit(0)).alias("element_no"),
        "razao_social",
        *[F.col(f"col.{path}").alias(name) for name, path in fields.items()],
    )


JOBS = [
    build_company_documents,
    export_company_documents,
    load_company_documents,
    document_collection_stats,
    flatten_document_establishments,
]
