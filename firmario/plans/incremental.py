"""Incrementally apply monthly deliveries to stored tables, documents and indexes, writing only the changes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.text import trigram_sort_key, trigrams
from firmario.functions.values import any_null
from firmario.operators.joins import skew_join
from firmario.operators.nesting import (
    DOCUMENT_ID,
    ELEMENTS_PER_PART,
    PART,
    explode_parts,
    nest_in_parts,
    find_oversized_parents,
    with_part_count,
)
from firmario.operators.ranking import greatest_per_key
from firmario.register import (
    COMPANY_KEY,
    ESTABLISHMENT_KEY,
    ESTABLISHMENT_VALUES,
    read_table,
)
from firmario.reporting import log
from firmario.sizing import ensure_parallelism
from firmario.sources import paths
from firmario.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from firmario.workspace import materialize, materialize_if_large, new_output_path

DELIVERY_ORDER = ["snapshot", "delivery_id"]
# Cutoff dates that split deliveries into merge batches by arrival time.
MERGE_DAYS = ("2026-04-01", "2026-06-14")
ELEMENT_FIELDS = ["cnpj_ordem", "cnpj_dv", "nome_fantasia", "situacao_cadastral", "uf"]


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per establishment by snapshot and delivery ID, regardless of arrival time."""
    return greatest_per_key(
        deliveries.dropna(subset=ESTABLISHMENT_KEY), ESTABLISHMENT_KEY, DELIVERY_ORDER
    )


class DeliveryLog:
    """Tracks the latest delivery per establishment so that late-arriving data cannot overwrite it."""

    def __init__(
        self, spark: SparkSession, store_folder: str, columns: Sequence[str]
    ) -> None:
        self.table = KeyedTable(
            spark, paths.join(store_folder, "deliveries"), ESTABLISHMENT_KEY
        )
        self.columns = list(
            dict.fromkeys([*ESTABLISHMENT_KEY, *DELIVERY_ORDER, *columns])
        )

    def newest(self, deliveries: DataFrame) -> DataFrame:
        """Merge a batch into the log and return the latest known delivery for each establishment in the batch."""
        batch = deliveries.select(*self.columns)
        if self.table.exists():
            keys = batch.select(*ESTABLISHMENT_KEY).distinct()
            batch = batch.unionByName(
                self.table.read().join(keys, ESTABLISHMENT_KEY, "semi")
            )
        latest = materialize(latest_deliveries(batch))
        self.table.upsert(latest)
        return latest


class EstablishmentStore:
    """Stores the current row for each establishment, along with its source delivery."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, ESTABLISHMENT_KEY)

    def start(self, establishments: DataFrame) -> None:
        """Initialize the store from a full dump, deduplicating by key and keeping the row with the greatest values."""
        deduplicated = greatest_per_key(
            self._keyed(establishments), ESTABLISHMENT_KEY, ESTABLISHMENT_VALUES
        )
        default_metadata = [
            "string(NULL) AS snapshot",
            "bigint(NULL) AS delivery_id",
            "'kept' AS origin",
        ]
        self.table.replace(deduplicated.selectExpr("*", *default_metadata))

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert rows that are new or newer than the stored version, ignoring stale and duplicate deliveries."""
        target = self.table.read()
        version = F.struct(*DELIVERY_ORDER)
        incoming = materialize_if_large(latest_deliveries(self._keyed(deliveries)))
        stored_versions = target.join(
            incoming.select(*ESTABLISHMENT_KEY), ESTABLISHMENT_KEY, "semi"
        ).select(
            *ESTABLISHMENT_KEY,
            version.alias("stored_version"),
            (F.col("origin") != "inserted").alias("in_dump"),
        )
        is_newer = F.isnull("stored_version") | (version > F.col("stored_version"))
        upserts = incoming.join(stored_versions, ESTABLISHMENT_KEY, "left").filter(
            is_newer
        )
        origin = F.when(F.col("in_dump"), "updated").otherwise("inserted")
        self.table.upsert(
            upserts.withColumn("origin", origin).selectExpr(*target.columns)
        )

    @staticmethod
    def _keyed(df: DataFrame) -> DataFrame:
        log.info(
            "Dropped %d rows with a null key",
            df.filter(any_null(ESTABLISHMENT_KEY)).count(),
        )
        return df.dropna(subset=ESTABLISHMENT_KEY)


def upsert_establishments(
    spark: SparkSession,
    data_dir: str,
    merge_days: Sequence[str] = MERGE_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Merge the monthly deliveries into the establishment store, batched by arrival time.

    The store is initialized from the full dump unless it already exists at ``output``.
    """
    store = EstablishmentStore(
        spark, output or new_output_path(spark, "current-establishments")
    )
    if not store.table.exists():
        store.start(read_table(spark, data_dir, "estabelecimentos"))
    deliveries = read_table(spark, data_dir, "estabelecimentos_monthly")
    received_at = F.col("received_at")
    for start_date, end_date in pairwise([None, *merge_days, None]):
        batch = (
            deliveries.filter(received_at >= start_date) if start_date else deliveries
        )
        store.merge(batch.filter(received_at < end_date) if end_date else batch)
    value_columns = [
        "situacao_cadastral",
        "nome_fantasia",
        "municipio",
        "correio_eletronico",
    ]
    return store.table.read().select(
        *ESTABLISHMENT_KEY, "origin", *DELIVERY_ORDER, *value_columns
    )


class DocumentStore:
    """Stores one document per company with its distinct establishments, splitting oversized documents into parts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        elements_per_part: int = ELEMENTS_PER_PART,
    ) -> None:
        self.table = KeyedTable(spark, folder, [DOCUMENT_ID, PART])
        self.deliveries = DeliveryLog(spark, folder, ELEMENT_FIELDS)
        self.elements_per_part = elements_per_part

    def start(self, companies: DataFrame, establishments: DataFrame) -> None:
        """Initialize the store from a full dump."""
        ids = (
            companies.select(F.col(COMPANY_KEY).alias(DOCUMENT_ID)).dropna().distinct()
        )
        elements = self._elements(
            establishments.dropna(subset=ESTABLISHMENT_KEY)
        ).distinct()
        self.table.replace(self._nest(ids, materialize_if_large(elements)))

    def apply(self, deliveries: DataFrame) -> DataFrame:
        """Rewrite changed documents and return their ``_id`` and previous establishment count, ``n_before``.

        Batches may arrive out of order: stale and duplicate deliveries have no effect.
        """
        incoming = self._elements(self.deliveries.newest(deliveries))
        stored = materialize(
            self.table.read().join(
                incoming.select(DOCUMENT_ID).distinct(), DOCUMENT_ID, "semi"
            )
        )
        old = stored.select(DOCUMENT_ID, F.inline("estabelecimentos"))
        new = skew_join(
            old, incoming, [DOCUMENT_ID, "cnpj_ordem", "cnpj_dv"], "anti"
        ).unionByName(incoming)

        symmetric_diff = (
            old.unionByName(new).groupBy(*old.columns).count().filter("count = 1")
        )
        old_sizes = stored.groupBy(DOCUMENT_ID).agg(
            F.sum(F.size("estabelecimentos")).cast("int").alias("n_before")
        )
        changed = materialize(
            old_sizes.join(symmetric_diff.select(DOCUMENT_ID).distinct(), DOCUMENT_ID)
        )
        changed_ids = changed.select(DOCUMENT_ID)
        new_parts = self._nest(
            changed_ids,
            materialize_if_large(skew_join(new, changed_ids, [DOCUMENT_ID], "semi")),
        )
        old_parts = stored.join(changed_ids, DOCUMENT_ID).select(*self.table.key)
        parts = new_parts.join(old_parts, self.table.key, "full")
        self.table.upsert(
            parts.withColumn(TOMBSTONE_COLUMN, F.isnull("estabelecimentos"))
        )
        return changed

    @staticmethod
    def _elements(establishments: DataFrame) -> DataFrame:
        return establishments.select(
            F.col(COMPANY_KEY).alias(DOCUMENT_ID), *ELEMENT_FIELDS
        )

    def _nest(self, ids: DataFrame, elements: DataFrame) -> DataFrame:
        oversized = find_oversized_parents(
            [elements], DOCUMENT_ID, self.elements_per_part
        )
        children = elements.select(
            DOCUMENT_ID, F.struct(*ELEMENT_FIELDS).alias("estabelecimentos")
        )
        parts = explode_parts(with_part_count(ids, DOCUMENT_ID, oversized)).drop(
            "n_parts"
        )
        nested = parts.join(
            nest_in_parts(children, DOCUMENT_ID, oversized), self.table.key, "left"
        )
        return nested.withColumn(
            "estabelecimentos", F.coalesce("estabelecimentos", F.array())
        )


def refresh_company_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the monthly deliveries to the document store and return the changed documents with their parts merged.

    The store is initialized from the full dump unless it already exists at ``output``.
    """
    store = DocumentStore(spark, output or new_output_path(spark, "current-documents"))
    if not store.table.exists():
        store.start(
            read_table(spark, data_dir, "empresas"),
            read_table(spark, data_dir, "estabelecimentos"),
        )
    changed = store.apply(read_table(spark, data_dir, "estabelecimentos_monthly"))
    all_establishments = F.sort_array(
        F.flatten(F.collect_list("estabelecimentos"))
    ).alias("estabelecimentos")
    return (
        store.table.read()
        .join(changed, DOCUMENT_ID)
        .groupBy(DOCUMENT_ID, "n_before")
        .agg(all_establishments)
    )


class TradeNameIndex:
    """Inverted index of trade-name trigrams, with one posting per establishment and trigram."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark,
            folder,
            [*ESTABLISHMENT_KEY, "term"],
            sort_by=[trigram_sort_key("term")],
        )
        self.deliveries = DeliveryLog(spark, folder, ["nome_fantasia"])

    def start(self, establishments: DataFrame) -> None:
        """Build the index from a full dump. A duplicate key is indexed under the trigrams of all its names."""
        names = establishments.select(*ESTABLISHMENT_KEY, "nome_fantasia").dropna()
        names = materialize_if_large(names.distinct())
        # Only the few keys with multiple names can produce duplicate postings, so only their postings are shuffled.
        duplicate_keys = materialize_if_large(
            names.groupBy(*ESTABLISHMENT_KEY).count().filter("count > 1")
        )
        single_name, multi_name = (
            skew_join(names, duplicate_keys, ESTABLISHMENT_KEY, how)
            for how in ("anti", "semi")
        )
        self.table.replace(
            self._postings(single_name).union(self._postings(multi_name).distinct())
        )

    def apply(self, deliveries: DataFrame) -> DataFrame:
        """Apply a possibly late batch, writing only added and removed postings, and return them with their action."""
        names = self.deliveries.newest(deliveries)
        old = (
            self.table.read()
            .join(names, ESTABLISHMENT_KEY, "semi")
            .withColumn("weight", F.lit(-1))
        )
        new = self._postings(names).withColumn("weight", F.lit(1))
        deltas = (
            old.unionByName(new)
            .groupBy(*self.table.key)
            .agg(F.sum("weight").alias("weight"))
        )
        changes = materialize(
            deltas.filter("weight != 0")
            .withColumn(TOMBSTONE_COLUMN, F.col("weight") < 0)
            .drop("weight")
        )
        self.table.upsert(changes)
        return changes.select(
            *self.table.key,
            F.when(F.col(TOMBSTONE_COLUMN), "remove").otherwise("add").alias("action"),
        )

    @staticmethod
    def _postings(establishments: DataFrame) -> DataFrame:
        names = ensure_parallelism(
            establishments.select(*ESTABLISHMENT_KEY, "nome_fantasia").dropna()
        )
        return names.select(
            *ESTABLISHMENT_KEY, F.explode(trigrams("nome_fantasia")).alias("term")
        )


def refresh_trigram_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the trade-name index from the monthly deliveries and return the changed postings.

    The index is built from the full dump unless it already exists at ``output``.
    """
    index = TradeNameIndex(spark, output or new_output_path(spark, "trade-name-index"))
    if not index.table.exists():
        index.start(read_table(spark, data_dir, "estabelecimentos"))
    return index.apply(read_table(spark, data_dir, "estabelecimentos_monthly"))


JOBS = [upsert_establishments, refresh_company_documents, refresh_trigram_index]
