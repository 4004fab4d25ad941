"""Change tracking for establishments across monthly snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from firmario.operators.joins import skew_join
from firmario.operators.ranking import greatest_per_key
from firmario.register import ESTABLISHMENT_KEY, ESTABLISHMENT_VALUES, read_table
from firmario.sources.tables import output_table_path, write_parquet
from firmario.workspace import materialize_if_large

TRACKED_COLUMNS = [
    "situacao_cadastral",
    "municipio",
    "cnae_fiscal_principal",
    "nome_fantasia",
]


def _snapshot_window() -> WindowSpec:
    return Window.partitionBy(*ESTABLISHMENT_KEY).orderBy("snapshot")


def build_snapshot_history(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per establishment and snapshot, keeping the latest delivery.

    ``now`` holds the given columns; ``before`` holds their values in the previous snapshot, or null if the
    establishment was absent from it. Deduplication runs first, so each window has at most one row per month.
    """
    valid_df = deliveries.dropna(subset=ESTABLISHMENT_KEY)
    window = Window.orderBy("snapshot")
    adjacent_snapshots = {
        "previous_snapshot": F.lag("snapshot").over(window),
        "next_snapshot": F.lead("snapshot").over(window),
    }
    calendar = materialize_if_large(
        valid_df.select("snapshot").distinct().withColumns(adjacent_snapshots)
    )
    records = valid_df.select(
        *ESTABLISHMENT_KEY, "snapshot", "delivery_id", F.struct(*columns).alias("now")
    )
    joined = skew_join(records, calendar, ["snapshot"])
    deduplicated = greatest_per_key(
        joined, [*ESTABLISHMENT_KEY, "snapshot"], ["delivery_id"]
    )
    in_previous_snapshot = F.lag("snapshot").over(_snapshot_window()) == F.col(
        "previous_snapshot"
    )
    return deduplicated.withColumn(
        "before", F.when(in_previous_snapshot, F.lag("now").over(_snapshot_window()))
    )


def diff_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the establishments added, removed or changed between consecutive snapshots, with the changed columns."""
    history = build_snapshot_history(
        read_table(spark, data_dir, "estabelecimentos_monthly"), ESTABLISHMENT_VALUES
    )
    is_new = F.isnull("before") & F.isnotnull("previous_snapshot")
    change_type = F.when(is_new, "added").when(
        F.col("now") != F.col("before"), "changed"
    )
    is_retained = (
        F.lead("snapshot").over(_snapshot_window()).eqNullSafe(F.col("next_snapshot"))
    )
    changed_columns_sql = ", ".join(
        f"if(now.{name} <=> before.{name}, NULL, '{name}')"
        for name in ESTABLISHMENT_VALUES
    )
    events = history.withColumns(
        {"arrival": change_type, "departure": F.when(~is_retained, "removed")}
    ).selectExpr(
        *ESTABLISHMENT_KEY,
        f"""stack(2,
            snapshot, arrival, if(arrival = 'changed', concat_ws(',', {changed_columns_sql}), NULL),
            next_snapshot, departure, NULL
        ) AS (snapshot, change_type, changed_columns)""",
    )
    return events.dropna(subset="change_type").select(
        "snapshot", *ESTABLISHMENT_KEY, "change_type", "changed_columns"
    )


def establishment_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each establishment's status, municipality, activity and trade name.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. Absence from a snapshot also closes a version.
    """
    history = build_snapshot_history(
        read_table(spark, data_dir, "estabelecimentos_monthly"), TRACKED_COLUMNS
    )
    version = (
        F.count_if(~F.col("now").eqNullSafe(F.col("before")))
        .over(_snapshot_window())
        .cast("int")
    )
    scd2_history = (
        history.withColumn("version", version)
        .groupBy(*ESTABLISHMENT_KEY, "version", "now")
        .agg(
            F.min("snapshot").alias("valid_from"),
            F.max_by("next_snapshot", "snapshot").alias("valid_to"),
        )
        .select(*ESTABLISHMENT_KEY, "version", "valid_from", "valid_to", "now.*")
    )
    return write_parquet(
        scd2_history, output_table_path(spark, output, "establishment_history")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-to-month registration status transitions, with each one's share of its ``from_status`` total."""
    history = build_snapshot_history(
        read_table(spark, data_dir, "estabelecimentos_monthly"), ["situacao_cadastral"]
    )
    transitions = history.filter(F.isnotnull("before")).selectExpr(
        "snapshot",
        "before.situacao_cadastral AS from_status",
        "now.situacao_cadastral AS to_status",
    )
    counts = transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("n_establishments")
    )
    from_status_total = F.sum("n_establishments").over(
        Window.partitionBy("snapshot", "from_status")
    )
    return counts.withColumn("share", F.col("n_establishments") / from_status_total)


def municipality_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the establishments that moved into and out of each municipality between consecutive snapshots."""
    history = build_snapshot_history(
        read_table(spark, data_dir, "estabelecimentos_monthly"), ["municipio"]
    )
    relocations = history.filter("now.municipio != before.municipio")
    deltas = relocations.selectExpr(
        "snapshot",
        "stack(2, now.municipio, 1, before.municipio, -1) AS (municipio, change)",
    )
    return deltas.groupBy("snapshot", "municipio").agg(
        F.count_if(F.col("change") > 0).alias("n_arrived"),
        F.count_if(F.col("change") < 0).alias("n_left"),
        F.sum("change").alias("net_gain"),
    )


JOBS = [
    diff_monthly_snapshots,
    establishment_history,
    status_transitions,
    municipality_relocations,
]
