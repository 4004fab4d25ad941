"""Shared helpers for corpus operators: table loading, tokenisation, held-out folds and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.sizing import ensure_parallelism
from firmario.sources import paths
from firmario.workspace import materialize, materialize_and_count

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Replaces a null id in a row key so that it sorts last.
NULL_ID_SENTINEL = 2**63 - 1
MAX_BROADCAST_KEYS = 500_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 12 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(paths.join(data_dir, f"{name}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a non-null key that sorts by ``doc_id`` and distinguishes different texts with the same id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return F.struct(
        doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("variant")
    ).alias("key")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def prepare_for_python(df: DataFrame) -> DataFrame:
    """Prepare texts for a Python UDF by partitioning them across all cores and limiting the Arrow batch size.

    The JVM and the Python worker each hold several off-heap copies of a batch, so the session's batch size is
    lowered unless it is already configured.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return ensure_parallelism(df)


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "semi") -> DataFrame:
    """Semi or anti join on all columns of ``keys``, which must be fixed-width.

    The distinct keys are counted eagerly. Up to ``MAX_BROADCAST_KEYS`` are broadcast to avoid shuffling wide rows.
    """
    keys, n_keys = materialize_and_count(keys.distinct())
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    strategy = (
        "broadcast" if broadcast_enabled and n_keys <= MAX_BROADCAST_KEYS else "merge"
    )
    return df.join(keys.hint(strategy), keys.columns, how)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents kept by ``decisions`` (``key`` and ``kept`` for each row), deduplicated by row key."""
    key_stats = decisions.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    dropped_or_duplicated = materialize(
        key_stats.filter(~F.col("kept") | (F.col("n_rows") > 1))
    )
    keyed = docs.select(row_key(), F.struct("*").alias("row"))
    result = filter_by_keys(keyed, dropped_or_duplicated.select("key"), "anti")
    dup_keys = dropped_or_duplicated.filter("kept").select("key")
    if not dup_keys.isEmpty():
        result = result.unionByName(
            filter_by_keys(keyed, dup_keys)
            .groupBy("key")
            .agg(F.first("row").alias("row"))
        )
    return result.select("row.*")
