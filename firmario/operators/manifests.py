"""File manifests from directory listings: link extraction, snapshot selection, table routing and sync planning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmario.functions.markup import (
    extract_attribute_value,
    decode_entities,
    extract_href_attributes,
)
from firmario.functions.text import last_path_segment
from firmario.functions.values import is_full_match
from firmario.sizing import ensure_parallelism

ARCHIVE_SUFFIX = ".zip"
SNAPSHOT_PATTERN = "[0-9]{4}-[0-9]{2}"
SYNC_ACTIONS = ("new", "refresh", "skip")


def extract_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Return one row per anchor with an ``href``: the page's other columns, a 1-based ``link_no``, and ``href``."""
    page_columns = [column for column in pages.columns if column != html]
    anchors = ensure_parallelism(pages).select(
        *page_columns,
        F.posexplode(extract_href_attributes(html)).alias("position", "attribute"),
    )
    link_no = F.col("position") + 1
    links = anchors.select(
        *page_columns,
        link_no.alias("link_no"),
        extract_attribute_value("attribute").alias("href"),
    )
    return links.withColumn("href", decode_entities(F.col("href")))


def latest_snapshot(links: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the latest ``yyyy-MM`` directory per group as ``snapshot``, omitting groups without one."""
    month = F.when(
        is_full_match("href", f"{SNAPSHOT_PATTERN}/?"),
        F.substring_index("href", "/", 1),
    )
    return (
        links.groupBy(*group_columns)
        .agg(F.max(month).alias("snapshot"))
        .dropna(subset="snapshot")
    )


def archive_urls(links: DataFrame, suffix: str = ARCHIVE_SUFFIX) -> DataFrame:
    """Return distinct archive links, setting ``url`` to the archive's full URL and adding ``file_name``."""
    archives = links.filter(F.col("href").endswith(suffix)).withColumn(
        "url", F.concat("url", "href")
    )
    return (
        archives.drop("link_no", "href")
        .distinct()
        .withColumn("file_name", last_path_segment("url"))
    )


def match_table_names(path: Column | str, tables: Iterable[str]) -> Column:
    """Return the tables whose title-cased name is a case-sensitive prefix of the archive's file name."""
    file_name = last_path_segment(path)
    is_archive = file_name.endswith(ARCHIVE_SUFFIX)
    matches = [
        F.when(is_archive & file_name.startswith(table.title()), table)
        for table in tables
    ]
    return F.array_compact(F.array(*matches))


def route_files(manifest: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Return one row per file and matching table; ``table_name`` is null for unmatched files."""
    return manifest.withColumn(
        "table_name", F.explode_outer(match_table_names("path", tables))
    )


def plan_sync(remote: DataFrame, local: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each remote file a sync action: ``new``, ``refresh`` or ``skip``.

    The inputs' ``size_bytes`` columns are renamed to ``remote_size`` and ``local_size``. A file is skipped only
    if both sizes are known, non-zero and equal.
    """
    local_files = local.select(
        *keys, F.col("size_bytes").alias("local_size"), F.lit(True).alias("_is_copied")
    )
    files = remote.withColumnRenamed("size_bytes", "remote_size").join(
        local_files, list(keys), "left"
    )
    is_complete = (F.col("remote_size") == F.col("local_size")) & (
        F.col("remote_size") != 0
    )
    action = (
        F.when(F.isnull("_is_copied"), "new")
        .when(is_complete, "skip")
        .otherwise("refresh")
    )
    return files.withColumn("action", action).drop("_is_copied")
