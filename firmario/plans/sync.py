"""Discover the archives on the source sites and plan which ones to download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.values import is_full_match
from firmario.operators.frames import count_by_status
from firmario.operators.manifests import (
    SNAPSHOT_PATTERN,
    SYNC_ACTIONS,
    archive_urls,
    extract_links,
    latest_snapshot,
    plan_sync,
    match_table_names,
)
from firmario.register import REGISTER, read_table
from firmario.reporting import report_counts, report_problems
from firmario.sources.tables import table_path, write_parquet
from firmario.workspace import materialize, new_output_path


def latest_snapshot_folders(root_pages: DataFrame) -> DataFrame:
    """Return ``(source_name, snapshot, url)`` for the latest monthly folder linked from each root page."""
    links = extract_links(root_pages.select("url", "source_name", "html"))
    folder_url = F.concat("url", F.lit("/"), "snapshot", F.lit("/")).alias("url")
    return latest_snapshot(links, ["url", "source_name"]).select(
        "source_name", "snapshot", folder_url
    )


def _build_sync_plan(
    pages: DataFrame, folders: DataFrame, file_sizes: DataFrame
) -> DataFrame:
    archives = archive_urls(
        extract_links(pages.select("url", "html").join(folders, "url"))
    )
    remote_files = archives.join(
        file_sizes.withColumnRenamed("location", "url"), "url", "left"
    )
    local_path = F.concat_ws("/", F.lit("incoming"), "source_name", "file_name")
    plan = plan_sync(
        remote_files.withColumn("location", local_path), file_sizes, ["location"]
    )
    return plan.select(
        "source_name",
        "snapshot",
        "url",
        "file_name",
        "remote_size",
        "local_size",
        "action",
    )


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from every listing page, in document order."""
    return extract_links(
        read_table(spark, data_dir, "listing_pages").select("url", "html")
    )


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's latest monthly snapshot and its folder URL."""
    return latest_snapshot_folders(
        read_table(spark, data_dir, "listing_pages").filter("url = base_url")
    )


def sync_snapshot_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Determine which archives in each source's latest snapshot need to be downloaded.

    Writes the plan and a list of sources with no archives available. Never falls back to older snapshots.
    """
    output = output or new_output_path(spark, "sync")
    pages = read_table(spark, data_dir, "listing_pages")
    folders = materialize(latest_snapshots(spark, data_dir))
    plan = _build_sync_plan(pages, folders, read_table(spark, data_dir, "file_sizes"))
    plan = write_parquet(plan, table_path(output, "plan"))
    report_counts("Archives to sync", plan, "action", SYNC_ACTIONS)

    snapshots = folders.groupBy("source_name").agg(F.max("snapshot").alias("snapshot"))
    empty_sources = (
        pages.select("source_name").distinct().exceptAll(plan.select("source_name"))
    )
    problem = F.when(F.isnull("snapshot"), "no_snapshot").otherwise("no_archives")
    report_path = table_path(output, "idle_sources")
    empty_sources = write_parquet(
        empty_sources.join(snapshots, "source_name", "left").withColumn(
            "problem", problem
        ),
        report_path,
    )
    report_problems("Source with nothing to fetch", empty_sources, report_path)
    return plan


def sync_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archives the next sync would download, re-download and skip, without writing any output."""
    pages, file_sizes = (
        read_table(spark, data_dir, name) for name in ("listing_pages", "file_sizes")
    )
    return count_by_status(
        _build_sync_plan(pages, latest_snapshots(spark, data_dir), file_sizes),
        "action",
        SYNC_ACTIONS,
    )


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables with no shard in each published snapshot, to avoid loading an incomplete snapshot."""
    relative_path = F.substr("url", F.length("base_url") + 1)
    is_snapshot_folder = F.startswith("url", "base_url") & is_full_match(
        relative_path, f"/{SNAPSHOT_PATTERN}/"
    )
    folders = read_table(spark, data_dir, "listing_pages").filter(is_snapshot_folder)
    archive_stats = (
        archive_urls(extract_links(folders.selectExpr("url AS page", "url", "html")))
        .withColumn("tables", match_table_names("file_name", REGISTER.tables))
        .groupBy(F.col("page").alias("url"))
        .agg(
            F.count("*").alias("n_archives"),
            F.count_if(F.size("tables") == 0).alias("n_unrouted"),
            F.flatten(F.collect_set("tables")).alias("tables"),
        )
    )
    missing_tables = F.array_except(
        F.lit(sorted(REGISTER.tables)), F.coalesce("tables", F.array())
    )
    folder_stats = folders.join(archive_stats, "url", "left").fillna(0)
    return folder_stats.select(
        "url",
        "source_name",
        F.btrim(relative_path, F.lit("/")).alias("snapshot"),
        "n_archives",
        "n_unrouted",
        F.array_join(missing_tables, ",").alias("missing_tables"),
    )


JOBS = [
    extract_page_links,
    latest_snapshots,
    sync_snapshot_plan,
    sync_action_counts,
    snapshot_completeness,
]
