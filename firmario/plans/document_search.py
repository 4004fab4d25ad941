"""Search company documents by full scan or through stored inverted indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.text import words
from firmario.operators.nesting import (
    DOCUMENT_ID,
    find_all,
    find_any,
    find_field,
    find_regex,
    any_element_matches,
)
from firmario.operators.postings import (
    build_postings,
    prune_postings,
    search_postings,
    write_postings,
)
from firmario.operators.search import text_search
from firmario.plans.documents import collection_folder, read_company_documents
from firmario.register import ACTIVE, read_table
from firmario.sizing import ensure_parallelism
from firmario.sources.tables import output_table_path, table_path
from firmario.workspace import materialize

INDEX_TABLE = "document_postings"
WORD_FIELD = "razao_social"
# Paths of the indexed array fields, keyed by the field name used in saved searches.
VALUE_FIELDS = {
    "uf": "estabelecimentos.endereco.uf",
    "municipio": "estabelecimentos.endereco.municipio.codigo",
    "cnae_principal": "estabelecimentos.cnae_principal.codigo",
    "situacao_cadastral": "estabelecimentos.situacao_cadastral.codigo",
    "cnpj": "estabelecimentos.cnpj",
    "socio": "socios.nome",
}


def search_document_words(
    spark: SparkSession, data_dir: str, query: str = "restaurante"
) -> DataFrame:
    """Find companies whose legal name contains any query word, ignoring case, accents and a plural "s"."""
    docs = read_company_documents(spark, data_dir, WORD_FIELD)
    return text_search(docs, WORD_FIELD, query).select(DOCUMENT_ID, WORD_FIELD)


def find_active_documents_in_state(
    spark: SparkSession, data_dir: str, state: str = "SP"
) -> DataFrame:
    """Find companies with an establishment in the given state and an active establishment.

    ``same_establishment`` indicates whether a single establishment meets both conditions.
    """
    conditions = {VALUE_FIELDS["uf"]: state, VALUE_FIELDS["situacao_cadastral"]: ACTIVE}
    matches = find_all(
        read_company_documents(spark, data_dir, "razao_social", *conditions), conditions
    )
    return matches.select(
        DOCUMENT_ID,
        "razao_social",
        any_element_matches(conditions).alias("same_establishment"),
    )


def find_documents_by_activity(
    spark: SparkSession, data_dir: str, activity: str = "6201501"
) -> DataFrame:
    """Find companies that have an establishment of any status with the given main activity."""
    path = VALUE_FIELDS["cnae_principal"]
    return find_any(
        read_company_documents(spark, data_dir, "razao_social", path), path, activity
    ).select(
        DOCUMENT_ID,
        "razao_social",
        F.size(F.filter(path, lambda code: code == activity)).alias("n_matching"),
        F.size(path).alias("n_estabelecimentos"),
    )


def find_documents_by_registry_id(
    spark: SparkSession, data_dir: str, cnpj: str = "12345678000190"
) -> DataFrame:
    """Find companies that have an establishment with the given 14-digit registry id."""
    path = VALUE_FIELDS["cnpj"]
    matches = find_any(
        read_company_documents(spark, data_dir, "razao_social", path), path, cnpj
    )
    return matches.select(
        DOCUMENT_ID, "razao_social", F.size(path).alias("n_estabelecimentos")
    )


def find_documents_by_partner_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "SILVA"
) -> DataFrame:
    """Find companies with a partner whose name matches a regular expression."""
    path = VALUE_FIELDS["socio"]
    matches = find_regex(
        read_company_documents(spark, data_dir, "razao_social", path), path, pattern
    )
    with_names = matches.withColumn(
        "names", F.filter(path, lambda name: name.rlike(pattern))
    )
    return with_names.selectExpr(
        DOCUMENT_ID,
        "razao_social",
        "size(names) AS n_matching",
        "names[0] AS first_partner",
    )


def find_simples_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that opted for the simplified tax regime."""
    docs = read_company_documents(
        spark, data_dir, "razao_social", "capital_social", "simples"
    )
    matches = find_field(docs, "simples.optante_simples", True)
    return matches.select(
        DOCUMENT_ID, "razao_social", "capital_social", "simples.optante_mei"
    )


def index_documents(docs: DataFrame, path: str) -> DataFrame:
    """Overwrite the word and value postings of a collection, and return the stored index."""
    terms = {WORD_FIELD: words(WORD_FIELD)}
    terms |= {
        name: F.array_distinct(F.array_compact(field_path))
        for name, field_path in VALUE_FIELDS.items()
    }
    terms_map = F.create_map(
        *[expr for name, values in terms.items() for expr in (F.lit(name), values)]
    )
    field_terms = ensure_parallelism(docs).select(
        DOCUMENT_ID, F.explode(terms_map).alias("target_field", "terms")
    )
    postings = build_postings(
        field_terms, ["target_field", DOCUMENT_ID], F.col("terms")
    )
    sort_columns = ["target_field", "term"]
    return write_postings(
        postings.select(*sort_columns, DOCUMENT_ID, "n_terms"),
        path,
        sort_columns,
        DOCUMENT_ID,
    )


def build_document_indexes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the word and array-value indexes of the document collection."""
    docs = read_company_documents(spark, data_dir, WORD_FIELD, *VALUE_FIELDS.values())
    # Materialize first: sorting the postings scans the documents twice, and parsing them dominates the cost.
    return index_documents(
        materialize(docs), output_table_path(spark, output, INDEX_TABLE)
    )


def search_indexed_documents(index: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``(search_id, _id, n_matched)`` for a table of word and exact-value searches."""
    kind, field = F.col("kind"), F.col("target_field")
    word_terms = F.when((kind == "words") & (field == WORD_FIELD), words("query_text"))
    terms = word_terms.when(
        (kind == "exact") & field.isin(*VALUE_FIELDS),
        F.array_compact(F.array("query_text")),
    )
    query_postings = build_postings(searches, ["search_id", "target_field"], terms)
    hits = search_postings(
        prune_postings(index, query_postings), query_postings, scope=["target_field"]
    )
    return hits.select("search_id", DOCUMENT_ID, "n_matched")


def search_document_indexes(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Run all saved word and exact-value searches against an index, building one if no ``index`` folder is given."""
    if index:
        postings = spark.read.parquet(
            table_path(collection_folder(spark, index), INDEX_TABLE)
        )
    else:
        postings = build_document_indexes(spark, data_dir)
    return search_indexed_documents(
        postings, read_table(spark, data_dir, "saved_searches")
    )


JOBS = [
    search_document_words,
    find_active_documents_in_state,
    find_documents_by_activity,
    find_documents_by_registry_id,
    find_documents_by_partner_pattern,
    find_simples_documents,
    build_document_indexes,
    search_document_indexes,
]
