"""Sync an incoming directory, copying only the archives that are missing or differ in size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.operators.frames import literal_frame
from firmario.operators.manifests import archive_urls, extract_links, plan_sync
from firmario.plans.sync import latest_snapshot_folders
from firmario.reporting import report_counts
from firmario.sources import paths
from firmario.sources.files import (
    COPY_STATUSES,
    Opener,
    copy_files,
    discover_archives,
    open_file,
)
from firmario.sources.web import Requester, fetch_pages, probe_sizes, request_url


def _mirror_files(
    remote_manifest: DataFrame, incoming_dir: str, opener: Opener, verify_skipped: bool
) -> DataFrame:
    paths.make_folder(remote_manifest.sparkSession, incoming_dir)
    sync_plan = plan_sync(
        remote_manifest,
        discover_archives(remote_manifest.sparkSession, incoming_dir),
        ["path"],
    )
    manifest = sync_plan.selectExpr(
        "path", "location", "remote_size AS size_bytes", "action = 'skip' AS skip"
    )
    results = copy_files(manifest, incoming_dir, opener, verify_skipped)
    report_counts("Archives", results, "status", COPY_STATUSES)
    return results


def transfer_archives(
    spark: SparkSession, source: str, incoming_dir: str, verify_skipped: bool = False
) -> DataFrame:
    """Mirror the archives under a remote directory and return each file's status, size and checksum."""
    return _mirror_files(
        discover_archives(spark, source), incoming_dir, open_file, verify_skipped
    )


def download_snapshot(
    spark: SparkSession,
    base_url: str,
    incoming_dir: str,
    requester: Requester = request_url,
    month: str | None = None,
) -> DataFrame:
    """Download the archives of a monthly snapshot, defaulting to the latest one linked from the site's root page."""
    url = paths.join(base_url, month, "") if month else base_url.rstrip("/")
    page = fetch_pages(
        literal_frame(spark, [(base_url, url)], "source_name STRING, url STRING"),
        requester,
    )
    snapshot_page = (
        page if month else fetch_pages(latest_snapshot_folders(page), requester)
    )
    archives = (
        archive_urls(extract_links(snapshot_page))
        .groupBy("file_name")
        .agg(F.min("url").alias("url"))
    )
    remote_manifest = probe_sizes(archives, requester).selectExpr(
        "file_name AS path", "url AS location", "size_bytes"
    )
    if remote_manifest.isEmpty():
        raise FileNotFoundError(f"Found no monthly folder with archives at {url}")
    return _mirror_files(remote_manifest, incoming_dir, requester, verify_skipped=False)


def fetch_archives(
    spark: SparkSession, source: str, incoming_dir: str, month: str | None = None
) -> DataFrame:
    """Mirror archives from a website or directory. Attempt every file, then raise if any copy failed."""
    if source.startswith(("http://", "https://")):
        results = download_snapshot(spark, source, incoming_dir, month=month)
    else:
        results = transfer_archives(spark, source, incoming_dir)
    failure = results.filter(F.col("status") == "failed").first()
    if failure:
        raise OSError(
            f"Not all archives could be copied; {failure.path}: {failure.error}"
        )
    return results
