"""Streaming jobs over monthly establishment deliveries, which may be late, corrected or duplicated.

A delivery can arrive months late and must still be processed, so there is no watermark. State is bounded by
the number of tracked establishments and months, not by the number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.values import is_full_match
from firmario.operators.manifests import SNAPSHOT_PATTERN
from firmario.operators.search import DEFAULT_THRESHOLD
from firmario.plans.incremental import DELIVERY_ORDER
from firmario.plans.name_search import match_saved_searches
from firmario.register import ESTABLISHMENT_KEY, is_active
from firmario.sources.keyed_table import TOMBSTONE_COLUMN
from firmario.streaming.base import UpsertingJob


class LatestEstablishments(UpsertingJob):
    """Maintain the latest state of each establishment. An older snapshot never overwrites a newer one."""

    output_mode = "update"
    key = ESTABLISHMENT_KEY

    def transform(self, stream_df: DataFrame) -> DataFrame:
        state = F.struct(
            *DELIVERY_ORDER, "situacao_cadastral", "nome_fantasia", "municipio"
        )
        return (
            stream_df.dropna(subset=ESTABLISHMENT_KEY)
            .groupBy(*ESTABLISHMENT_KEY)
            .agg(
                F.max(state).alias("latest"), F.collect_set("snapshot").alias("months")
            )
            .selectExpr(
                *ESTABLISHMENT_KEY,
                "latest.*",
                "array_min(months) AS first_snapshot",
                "size(months) AS n_snapshots",
            )
        )


def _next_month(snapshot_col: str) -> Column:
    first_day = F.when(
        is_full_match(snapshot_col, SNAPSHOT_PATTERN),
        F.col(snapshot_col).try_cast("date"),
    )
    return F.substring(F.add_months(first_day, 1).cast("string"), 1, 7)


class DeactivationAlerts(UpsertingJob):
    """Maintain alerts for establishments that go from active in one month to inactive in the next.

    A late row or a correction for either month can raise, update or retract the alert.
    """

    output_mode = "update"
    key = [*ESTABLISHMENT_KEY, "snapshot"]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # A delivery affects two alerts: its own month's and, as the previous status, the next month's.
        months = F.posexplode(F.array("snapshot", _next_month("snapshot"))).alias(
            "age", "snapshot"
        )
        active = is_active().alias("active")
        delivery = F.struct(
            "delivery_id", active, "situacao_cadastral", "motivo_situacao_cadastral"
        )
        exploded_df = stream_df.select(
            *ESTABLISHMENT_KEY, delivery.alias("delivery"), months
        ).dropna()
        current, previous = (
            F.when(F.col("age") == age, F.col("delivery")) for age in (0, 1)
        )
        transitions_df = exploded_df.groupBy(*self.key).agg(
            F.max(current).alias("now"),
            F.max(previous).alias("before"),
            (F.bool_or(~current["active"]) & F.bool_or(previous["active"])).alias(
                "may_have_alerted"
            ),
        )
        is_deactivated = F.coalesce(
            F.col("before.active") & ~F.col("now.active"), F.lit(False)
        )
        return transitions_df.filter("may_have_alerted").select(
            *self.key,
            F.col("now.situacao_cadastral").alias("new_status"),
            F.col("now.motivo_situacao_cadastral").alias("reason"),
            (~is_deactivated).alias(TOMBSTONE_COLUMN),
        )


class SavedSearchMatches(UpsertingJob):
    """Match incoming trade names against saved fuzzy searches, keeping one row per search and establishment."""

    key = ["search_id", *ESTABLISHMENT_KEY]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        searches_df: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.searches = searches_df
        self.threshold = threshold

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *ESTABLISHMENT_KEY, "snapshot", "nome_fantasia"
        ).dropna()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        matches_df = match_saved_searches(
            batch_df, "nome_fantasia", self.searches, self.threshold
        )
        hits_df = matches_df.selectExpr(
            *self.key, "snapshot AS first_snapshot", "score AS best_score"
        )
        if self.table.exists():
            batch_keys_df = batch_df.select(*ESTABLISHMENT_KEY).distinct()
            hits_df = hits_df.unionByName(
                self.table.read().join(batch_keys_df, ESTABLISHMENT_KEY, "semi")
            )
        agg_exprs = [
            F.min("first_snapshot").alias("first_snapshot"),
            F.max("best_score").alias("best_score"),
        ]
        self.table.upsert(hits_df.groupBy(*self.key).agg(*agg_exprs))
