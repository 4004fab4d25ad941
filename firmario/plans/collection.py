"""Versioned document collection: company documents and their indexes are published together."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.text import words
from firmario.operators.frames import union_all
from firmario.operators.nesting import DOCUMENT_ID, element_count, find_field
from firmario.plans.document_search import INDEX_TABLE, WORD_FIELD, index_documents
from firmario.plans.documents import (
    DOCUMENT_TABLE,
    build_documents,
    load_exported_documents,
    read_labels,
)
from firmario.register import ACTIVE, read_code_lists, read_main_tables
from firmario.sources.json_lines import write_jsonl
from firmario.sources.tables import scan_parquet, table_path
from firmario.sources.versions import current_version, new_version
from firmario.workspace import new_output_path, scratch_scope


@dataclass(frozen=True)
class StandardSearches:
    """Parameters for the six standard searches. The sixth, for the simplified tax regime, has no parameter."""

    word: str = "restaurante"
    state: str = "SP"
    registry_id: str = "12345678000190"
    activity: str = "6201501"
    partner_pattern: str = "SILVA"


@dataclass(frozen=True)
class DocumentCollection:
    """One version of the collection: its documents and an inverted index of their words and array values."""

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, export: str, folder: str) -> DocumentCollection:
        """Load, index and publish a JSON Lines export. Readers see the previous version until this completes."""
        with new_version(spark, folder) as version_dir, scratch_scope(spark):
            documents = load_exported_documents(spark, export, version_dir)
            return cls(
                documents,
                index_documents(documents, table_path(version_dir, INDEX_TABLE)),
            )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> DocumentCollection:
        """Open the latest published version in ``folder``."""
        return cls(
            *scan_parquet(
                spark, current_version(spark, folder), [DOCUMENT_TABLE, INDEX_TABLE]
            ).values()
        )

    def ids_with(self, field: str, condition: Column) -> DataFrame:
        """Return the distinct IDs of documents whose indexed ``field`` has a ``term`` matching the condition."""
        return (
            self.postings.filter((F.col("target_field") == field) & condition)
            .select(DOCUMENT_ID)
            .distinct()
        )

    def answer(self, searches: StandardSearches) -> DataFrame:
        """Run the standard searches and return a ``(search_name, _id)`` row for each match."""
        term = F.col("term")
        active_ids = self.ids_with("situacao_cadastral", term == ACTIVE)
        results = {
            "word": self.ids_with(
                WORD_FIELD, term == F.get(words(F.lit(searches.word)), 0)
            ),
            "active_in_state": self.ids_with("uf", term == searches.state).join(
                active_ids, DOCUMENT_ID, "semi"
            ),
            "registry_id": self.ids_with("cnpj", term == searches.registry_id),
            "activity": self.ids_with("cnae_principal", term == searches.activity),
            "partner": self.ids_with("socio", term.rlike(searches.partner_pattern)),
            "simples": find_field(self.documents, "simples.optante_simples", True),
        }
        return union_all(
            ids.select(F.lit(name).alias("search_name"), DOCUMENT_ID)
            for name, ids in results.items()
        )


def publish_document_collection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    labels_file: str | None = None,
) -> DataFrame:
    """Export, load and index all company documents, then run the six standard searches on the stored collection."""
    output_dir = output or new_output_path(spark, "collection")
    export_path = table_path(output_dir, "empresas", "jsonl")
    tables = read_main_tables(spark, data_dir) | read_code_lists(spark, data_dir)
    write_jsonl(build_documents(tables, read_labels(labels_file)), export_path)
    collection = DocumentCollection.load(spark, export_path, output_dir)
    statuses = F.array_distinct(
        F.array_compact("estabelecimentos.situacao_cadastral.descricao")
    )
    summaries = collection.documents.select(
        DOCUMENT_ID,
        "razao_social",
        *[
            element_count(array_col).alias(f"n_{array_col}")
            for array_col in ("estabelecimentos", "socios")
        ],
        F.concat_ws(",", F.sort_array(statuses)).alias("situacoes"),
    )
    return (
        collection.answer(StandardSearches())
        .join(summaries, DOCUMENT_ID)
        .select("search_name", *summaries.columns)
    )


JOBS = [publish_document_collection]
