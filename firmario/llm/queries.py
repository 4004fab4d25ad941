"""Queries that run each corpus operator with its production settings on the full tables of a data directory.

Queries expressible in SQL have a DuckDB equivalent in ``sql/<name>.sql``, and the tests compare the two.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.llm.bloom_lm import score_documents, train_language_model
from firmario.llm.corpus import is_held_out, read_table
from firmario.llm.embedding_dedup import SpillForestConfig, find_near_duplicate_vectors
from firmario.llm.exact_dedup import find_exact_duplicates
from firmario.llm.language_id import (
    LanguageProfiles,
    identify_languages,
    train_profiles,
)
from firmario.llm.mixing import MixConfig, allocate_copies
from firmario.llm.near_dedup import MinHashConfig, find_near_duplicates
from firmario.llm.packing import pack_pieces
from firmario.llm.passage_dedup import remove_repeated_passages
from firmario.llm.secret_scan import PATTERN_KINDS, scan_secrets
from firmario.llm.tokenizing import tokenize_pieces, resolve_tokenizer_file
from firmario.llm.toxicity import score_toxicity, train_toxicity_model

MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_copies=2)
NEAR_DEDUP_CONFIG = MinHashConfig(percent=85)
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
# (number of folds, held-out fold) for each model.
_LANGUAGE_MODEL_FOLD = (10, 0)
_LANGUAGE_ID_FOLD = (4, 2)
_TOXICITY_FOLD = (5, 0)


def equivalent_sql(name: str) -> str:
    """Load the DuckDB query with the given name."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def train_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train language profiles, holding out 25% of the documents."""
    return train_profiles(docs.filter(~is_held_out(*_LANGUAGE_ID_FOLD)))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece's placement with a checksum instead of its token ids."""
    pieces = tokenize_pieces(
        docs, resolve_tokenizer_file(TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    return allocate_copies(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(*_LANGUAGE_MODEL_FOLD)
    model = train_language_model(docs.filter(~held_out))
    count_cols = (
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
    )
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the regex-matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages using profiles trained on 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(*_LANGUAGE_ID_FOLD).alias("held_out")
    return identify_languages(docs, train_language_profiles(docs)).select(
        "doc_id", held_out, "lang_pred", "score", "languages"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DEDUP_CONFIG
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each piece in the corpus."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate links and cluster by cosine similarity."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), SpillForestConfig(min_cosine=0.98)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(*_TOXICITY_FOLD)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )
