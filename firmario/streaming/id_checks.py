"""Validate a stream of manually entered registry IDs against the register."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.identifiers import typed_id, full_id
from firmario.operators.joins import skew_join
from firmario.register import ESTABLISHMENT_KEY, is_active
from firmario.sources.tables import table_path, write_parquet
from firmario.streaming.base import UpsertingJob
from firmario.workspace import materialize


class HourlyIdCheckCounts(UpsertingJob):
    """Count requests by event-time hour and outcome: no_id, unknown, active or inactive.

    Each request is counted once, however late it or a duplicate arrives. This requires state for every request.
    """

    output_mode = "update"
    key = ["request_hour", "outcome"]

    def __init__(
        self, spark: SparkSession, folder: str, establishments_df: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.establishments = establishments_df

    @cached_property
    def registered_ids(self) -> DataFrame:
        """The ``(cnpj, is_active)`` lookup table for the whole register, sorted by ID and written once per job."""
        grouped = self.establishments.groupBy(full_id(*ESTABLISHMENT_KEY).alias("cnpj"))
        ids_df = grouped.agg((F.count_if(is_active()) > 0).alias("is_active")).dropna()
        return write_parquet(
            ids_df.orderBy("cnpj"), table_path(self.folder, "registered_ids")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        requests_df = stream_df.select(
            "request_id",
            F.col("requested_at").cast("timestamp"),
            F.substring(
                F.col("requested_at").cast("string"), 1, len("yyyy-MM-dd HH")
            ).alias("request_hour"),
            typed_id("typed_id").alias("cnpj"),
        )
        # Unlike dropDuplicates, an aggregation combines a heavily duplicated request before the shuffle.
        # current_timestamp() is the micro-batch timestamp, which stays the same on replay.
        grouped = requests_df.withColumn("batch_time", F.current_timestamp()).groupBy(
            *requests_df.columns
        )
        return grouped.agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        ).filter("is_new")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df = materialize(batch_df.select("request_hour", "cnpj"))
        outcome = (
            F.when(F.isnull("cnpj"), "no_id")
            .when(F.isnull("is_active"), "unknown")
            .when(F.col("is_active"), "active")
            .otherwise("inactive")
        )
        matched_ids_df = self.registered_ids.join(
            requests_df.select("cnpj").distinct(), "cnpj", "semi"
        )
        joined_df = skew_join(requests_df, matched_ids_df, ["cnpj"], "left")
        counts_df = joined_df.groupBy("request_hour", outcome.alias("outcome")).agg(
            F.count("*").alias("n_requests")
        )
        if self.table.exists():
            stored_df = self.table.read().withColumnRenamed("n_requests", "n_stored")
            # Skip counts that this micro-batch has already incremented, so that replays are idempotent.
            pending_df = counts_df.join(stored_df, self.key, "left").filter(
                ~F.col("last_batch").eqNullSafe(batch_id)
            )
            counts_df = pending_df.selectExpr(
                *self.key, "n_requests + coalesce(n_stored, 0) AS n_requests"
            )
        self.table.upsert(
            counts_df.withColumn("last_batch", F.lit(batch_id).cast("bigint"))
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("last_batch")
