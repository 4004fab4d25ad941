"""Exact deduplication of new batches against immutable snapshots, prefiltered with binary fuse filters.

Texts are compared after ASCII lowercasing, and null is treated as an empty string.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from firmario.llm.corpus import (
    filter_by_keys,
    filter_kept_documents,
    row_key,
    text_or_empty,
    select_texts,
)
from firmario.llm.fuse_filter import build_filter, may_contain
from firmario.operators.frames import union_all
from firmario.operators.joins import skew_join
from firmario.sources import paths
from firmario.workspace import materialize, materialize_and_count

DIGESTS_PER_BUCKET = 100_000


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents, with one index entry per distinct text and one filter per bucket of entries."""

    docs: DataFrame
    entries: DataFrame
    filters: DataFrame
    n_buckets: int

    @classmethod
    def seal(
        cls, docs: DataFrame, digests_per_bucket: int = DIGESTS_PER_BUCKET
    ) -> Snapshot:
        """Index the documents. Texts are not copied into the index; they are re-read for byte-level comparison."""
        return _build_snapshot(docs, _compute_digests(docs), digests_per_bucket)

    def save(self, folder: str) -> None:
        """Write the index to ``folder``, which must not already contain one."""
        self.entries.write.parquet(paths.join(folder, "entries"))
        self.filters.withColumn("n_buckets", F.lit(self.n_buckets)).write.parquet(
            paths.join(folder, "filters")
        )

    @classmethod
    def load(cls, docs: DataFrame, folder: str) -> Snapshot:
        """Load the saved index for ``docs``. Raises ``FileNotFoundError`` if it is missing or partially written."""
        if not paths.is_complete(docs.sparkSession, paths.join(folder, "filters")):
            raise FileNotFoundError(f"{folder} holds no complete snapshot index")
        entries, filters = (
            docs.sparkSession.read.parquet(paths.join(folder, name))
            for name in ("entries", "filters")
        )
        return cls(
            docs,
            entries,
            filters.drop("n_buckets"),
            filters.agg(F.max("n_buckets")).first()[0] or 1,
        )


def _sha256(texts: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(text.as_buffer()).digest() for text in pc.ascii_lower(texts)],
        pa.binary(),
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    digest = F.arrow_udf(_sha256, BinaryType())("text").alias("digest")
    return materialize(select_texts(docs).select("doc_id", row_key(), digest))


def _deduplicate_digests(digests: DataFrame) -> tuple[DataFrame, int]:
    """Return one ``(digest, keeper)`` row per digest and the row count. ``keeper`` is the row with the largest id."""
    return materialize_and_count(
        digests.groupBy("digest").agg(F.max(F.struct("doc_id", "key")).alias("keeper"))
    )


def _assign_buckets(entries: DataFrame, n_buckets: int) -> DataFrame:
    return entries.withColumn("hash", F.xxhash64("digest")).withColumn(
        "bucket", F.pmod("hash", F.lit(n_buckets))
    )


def _extract_hashes(entries: pa.Table) -> np.ndarray:
    return entries["hash"].to_numpy().view(np.uint64)


def _build_snapshot(
    docs: DataFrame, digests: DataFrame, digests_per_bucket: int
) -> Snapshot:
    def build_bucket_filter(bucket: pa.Table) -> pa.Table:
        return pa.table(
            {
                "bucket": bucket["bucket"][:1],
                "data": [build_filter(_extract_hashes(bucket))],
            }
        )

    entries, n_entries = _deduplicate_digests(digests)
    n_buckets = n_entries // digests_per_bucket + 1
    buckets = (
        _assign_buckets(entries, n_buckets).select("bucket", "hash").groupBy("bucket")
    )
    filters = materialize(
        buckets.applyInArrow(build_bucket_filter, "bucket BIGINT, data BINARY")
    )
    return Snapshot(docs, entries, filters, n_buckets)


def _prefilter_candidates(
    incoming: DataFrame, n_incoming: int, snapshot: Snapshot
) -> DataFrame:
    """Return the incoming entries that pass their bucket's filter, replicating the filters for large batches."""

    def probe_filter(entries: pa.Table, filters: pa.Table) -> pa.Table:
        if not filters.num_rows:
            return entries.select(["digest", "keeper"]).slice(0, 0)
        return entries.select(["digest", "keeper"]).filter(
            may_contain(filters["data"][0].as_py(), _extract_hashes(entries))
        )

    n_replicas = n_incoming // (snapshot.n_buckets * DIGESTS_PER_BUCKET) + 1
    probes = _assign_buckets(incoming, snapshot.n_buckets).withColumn(
        "replica", F.pmod(F.hash("digest"), F.lit(n_replicas))
    )
    replicas = snapshot.filters.withColumn(
        "replica", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    cogrouped = probes.groupBy("bucket", "replica").cogroup(
        replicas.groupBy("bucket", "replica")
    )
    return materialize(cogrouped.applyInArrow(probe_filter, incoming.schema))


def _with_text(matches: DataFrame, docs: DataFrame, side: str) -> DataFrame:
    """Add a ``<side>_text`` column with the normalised text of the row referenced by the ``side`` column."""
    matched_docs = filter_by_keys(
        docs.select(row_key(), text_or_empty()), matches.select(f"{side}.key")
    )
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase).alias(
        f"{side}_text"
    )
    joined = matches.withColumn("key", F.col(f"{side}.key")).join(
        matched_docs.dropDuplicates(["key"]), "key"
    )
    return joined.select(*matches.columns, text)


def _find_existing_texts(
    batch: DataFrame, incoming: DataFrame, n_incoming: int, snapshot: Snapshot
) -> DataFrame:
    """Return ``(digest, holder)`` for incoming texts already in the snapshot, verified on the normalised bytes."""
    candidates = _prefilter_candidates(incoming, n_incoming, snapshot)
    existing = filter_by_keys(
        snapshot.entries, candidates.select("digest")
    ).withColumnRenamed("keeper", "holder")
    matches = materialize(candidates.join(existing, "digest"))
    text_pairs = _with_text(matches, batch, "keeper").join(
        _with_text(matches, snapshot.docs, "holder"), matches.columns
    )
    return text_pairs.filter(F.col("keeper_text") == F.col("holder_text")).select(
        "digest", "holder"
    )


def _match_digests(
    batch: DataFrame, digests: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Add each digest's canonical row (``keeper``) and whether that row comes from the batch itself (``is_new``)."""
    incoming, n_incoming = _deduplicate_digests(digests)
    candidates = [incoming.select("digest", F.lit(False).alias("is_held"), "keeper")]
    for snapshot in snapshots:
        existing = _find_existing_texts(batch, incoming, n_incoming, snapshot)
        candidates.append(
            existing.select(
                "digest", F.lit(True).alias("is_held"), F.col("holder").alias("keeper")
            )
        )
    best = (
        union_all(candidates)
        .groupBy("digest")
        .agg(F.max(F.struct("is_held", "keeper")).alias("claim"))
    )
    canonical_rows = materialize(
        best.select("digest", "claim.keeper", (~F.col("claim.is_held")).alias("is_new"))
    )
    return skew_join(digests, canonical_rows, ["digest"])


def match_batch(batch: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the id of the text's canonical row) and ``kept`` for each row of a new batch.

    Rows already in a snapshot take precedence. Among duplicates of a new text in the batch, the largest id is kept.
    """
    matched = _match_digests(batch, _compute_digests(batch), snapshots)
    is_kept = F.col("is_new") & (F.col("key") == F.col("keeper.key"))
    return matched.select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), is_kept.alias("kept")
    )


def _compute_dedup_decisions(docs: DataFrame, digests_per_bucket: int) -> DataFrame:
    """Snapshot the upper half of the ids and match the rest against it, keeping the largest id for each text."""
    digests = _compute_digests(docs)
    median_id = digests.agg(F.percentile_approx("doc_id", 0.5, 100)).first()[0] or 0
    in_snapshot = F.col("doc_id") > median_id
    is_incoming = ~in_snapshot | F.col("doc_id").isNull()
    snapshot = _build_snapshot(
        docs.filter(in_snapshot), digests.filter(in_snapshot), digests_per_bucket
    )
    snapshot_rows = skew_join(digests.filter(in_snapshot), snapshot.entries, ["digest"])
    incoming = _match_digests(
        docs.filter(is_incoming), digests.filter(is_incoming), [snapshot]
    )
    return snapshot_rows.unionByName(incoming.drop("is_new")).withColumn(
        "kept", F.col("key") == F.col("keeper.key")
    )


def find_exact_duplicates(
    docs: DataFrame, digests_per_bucket: int = DIGESTS_PER_BUCKET
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row, keeping the largest id per text.

    Null ids rank last. Identical rows each count towards ``group_size`` and get the same decision. Rows with the
    same id but different texts are treated as separate documents.
    """
    decisions = materialize(_compute_dedup_decisions(docs, digests_per_bucket))
    group_sizes = materialize(
        decisions.groupBy("keeper").agg(F.count("*").alias("group_size"))
    )
    keep_id = F.col("keeper.doc_id").alias("keep_id")
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return skew_join(decisions, group_sizes, ["keeper"]).select(
        "doc_id", keep_id, "group_size", "kept", text_sha256
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps for each distinct text, collapsing identical rows to one."""
    return filter_kept_documents(
        docs, _compute_dedup_decisions(docs, DIGESTS_PER_BUCKET)
    )
