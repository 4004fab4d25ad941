import hashlib
import io
from email.message import Message
from html import unescape
from html.entities import html5
from urllib.response import addinfourl

import pytest

from firmario.operators.frames import literal_frame
from firmario.operators.manifests import extract_links, latest_snapshot, plan_sync
from firmario.plans.sync import sync_snapshot_plan
from firmario.plans.transfer import download_snapshot, fetch_archives, transfer_archives
from firmario.sources.files import repartition_by_file_size
from firmario.sources.web import fetch_pages, probe_sizes
from tests.comparison import assert_same_rows
from tests.support import get_query_plan, write_files, write_tables


def read_files(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_links_are_extracted_only_from_anchor_elements(spark):
    html = """<link href="no"><!-- <a href="no"> --><SCRIPT>x = '<a href="no">'</SCRIPT><abbr href="no">
        <img alt='<a href="no">'><a name=top><a data-href="no" title="a > b, href='no'" HREF = ' one '>
        <a\nhref=two/ class=x><a href=""><a href><a href="P&amp;D&#46;zip?a&copy=1&apos;" href="no"><a hreflang=no>
        <a href="it's"><!-- <a href="no">"""
    pages_df = literal_frame(
        spark, [("page", html), ("failed", None)], "url STRING, html STRING"
    )
    links = [" one ", "two/", "", "", "P&D.zip?a&copy=1'", "it's"]
    assert_same_rows(
        extract_links(pages_df),
        [("page", position, link) for position, link in enumerate(links, 1)],
    )


def test_html_entities_are_decoded_without_python_udfs(spark):
    codes = [
        *range(300),
        0xD7FF,
        0xD800,
        0xDFFF,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1F600,
        0x1FFFF,
        0x10FFFD,
        0x110000,
        16**30,
    ]
    numeric = [
        template.format(code)
        for code in codes
        for template in ("&#{};", "&#{:012}", "&#x{:x};", "&#X{:012X}")
    ]
    links = [
        f"é{entity}/&"
        for entity in [
            *numeric,
            *(f"&{name}" for name in html5),
            "&#;",
            "&#x;",
            "&unknown;",
        ]
    ]
    pages_df = literal_frame(
        spark,
        [(link, f'<a href="{link}">') for link in links],
        "url STRING, html STRING",
    )
    links_df = extract_links(pages_df)
    assert "Python" not in get_query_plan(links_df)
    assert_same_rows(links_df, [(link, 1, unescape(link)) for link in links])


def test_all_links_are_extracted_from_large_page(spark):
    html = (
        "<!--"
        + "x" * 200_000
        + "--><p "
        + "a=b " * 20_000
        + ">"
        + "<a href=x>" * 20_000
    )
    assert (
        extract_links(literal_frame(spark, [(html,)], "html STRING")).count() == 20_000
    )


def test_latest_snapshot_ignores_malformed_months(spark):
    hrefs = ["../", "2023-12/", "2024-02", "2024-05-old/", "2024-06\n", "temp/"]
    links_df = literal_frame(
        spark,
        [("a", href) for href in hrefs] + [("b", "temp/")],
        "source STRING, href STRING",
    )
    assert latest_snapshot(links_df, ["source"]).collect() == [("a", "2024-02")]


def test_sync_skips_only_files_with_matching_nonzero_size(spark):
    schema = "name STRING, size_bytes BIGINT"
    remote_df = literal_frame(
        spark,
        [("same", 9), ("short", 9), ("unknown", None), ("empty", 0), ("absent", 9)],
        schema,
    )
    local_df = literal_frame(
        spark,
        [("same", 9), ("short", 4), ("unknown", 9), ("empty", 0), ("left over", 1)],
        schema,
    )
    actions = dict(
        plan_sync(remote_df, local_df, ["name"]).select("name", "action").collect()
    )
    assert actions == {
        "same": "skip",
        "short": "refresh",
        "unknown": "refresh",
        "empty": "refresh",
        "absent": "new",
    }


def test_sync_plan_reports_idle_sources_and_zero_counts(spark, tmp_path, caplog):
    pages = [
        {
            "url": "a",
            "source_name": "a",
            "base_url": "a",
            "html": "<a href=2026-01/><a href=2026-02/>",
        },
        {
            "url": "a/2026-01/",
            "source_name": "a",
            "base_url": "a",
            "html": "<a href=Old.zip>",
        },
        {"url": "b", "source_name": "b", "base_url": "b"},
    ]
    data_dir = write_tables(spark, tmp_path, listing_pages=pages, file_sizes=[])
    with caplog.at_level("INFO", "firmario"):
        assert sync_snapshot_plan(spark, data_dir, str(tmp_path / "out")).isEmpty()
    assert "0 new, 0 refresh, 0 skip" in caplog.text
    idle_sources_df = spark.read.parquet(str(tmp_path / "out" / "idle_sources.parquet"))
    assert_same_rows(
        idle_sources_df, [("a", "2026-02", "no_archives"), ("b", None, "no_snapshot")]
    )


def test_transfer_copies_only_missing_incomplete_or_empty_archives(spark, tmp_path):
    archives = {
        "whole.zip": b"1234",
        "half.zip": b"1234",
        "a b/_new.zip": b"56",
        "empty.zip": b"",
    }
    remote_dir = write_files(tmp_path / "remote", {**archives, "notes.ZIP": b"x"})
    incoming_dir = write_files(
        tmp_path / "incoming",
        {"whole.zip": b"1234", "half.zip": b"12", "empty.zip": b""},
    )
    expected = [
        (
            path,
            "skipped" if path == "whole.zip" else "downloaded",
            len(data),
            hashlib.sha256(data).hexdigest(),
            None,
        )
        for path, data in archives.items()
    ]
    assert_same_rows(
        transfer_archives(spark, remote_dir, incoming_dir, verify_skipped=True),
        expected,
    )
    assert read_files(tmp_path / "incoming") == archives
    recopied_df = transfer_archives(spark, remote_dir, incoming_dir).filter(
        "status != 'skipped'"
    )
    assert [row.path for row in recopied_df.collect()] == ["empty.zip"]


def test_failed_copy_leaves_no_partial_file_and_does_not_block_other_copies(
    spark, tmp_path
):
    remote_dir = write_files(
        tmp_path / "remote", {"blocked.zip": b"1", "fine.zip": b"2"}
    )
    incoming_dir = write_files(
        tmp_path / "incoming", {"blocked.zip/a folder is in the way": b""}
    )
    with pytest.raises(OSError, match="blocked.zip"):
        fetch_archives(spark, remote_dir, incoming_dir)
    assert read_files(tmp_path / "incoming") == {
        "blocked.zip/a folder is in the way": b"",
        "fine.zip": b"2",
    }


def test_downloads_latest_snapshot_from_site(spark, tmp_path):
    # Mock site; one response is truncated to simulate a connection dropped mid-download.
    site = {
        "https://site.example/data": b"<a href='2026-01/'></a><a href='2026-02/'></a>",
        "https://site.example/data/2026-02/": b"<a href=A.zip><a href=A.zip><a href=Cut.zip><a href=Gone.zip>",
        "https://site.example/data/2026-02/A.zip": b"abc",
        "https://site.example/data/2026-02/Cut.zip": b"abcdef",
    }

    def mock_request(url, method="GET"):
        if url not in site:
            raise FileNotFoundError(url)
        headers = Message()
        headers["Content-Length"] = str(len(site[url]))
        return addinfourl(
            io.BytesIO(site[url][:3] if url.endswith("Cut.zip") else site[url]),
            headers,
            url,
        )

    result_df = download_snapshot(
        spark, "https://site.example/data/", str(tmp_path / "incoming"), mock_request
    )
    expected_statuses = {
        "A.zip": "downloaded",
        "Cut.zip": "failed",
        "Gone.zip": "failed",
    }
    assert dict(result_df.select("path", "status").collect()) == expected_statuses
    assert read_files(tmp_path / "incoming") == {"A.zip": b"abc"}
    with pytest.raises(FileNotFoundError):
        download_snapshot(
            spark, "https://other.example", str(tmp_path / "incoming"), mock_request
        )
    with pytest.raises(FileNotFoundError, match="2026-01"):
        download_snapshot(
            spark,
            "https://site.example/data/",
            str(tmp_path / "incoming"),
            mock_request,
            "2026-01",
        )
    assert (
        download_snapshot(
            spark, "https://site.example/data", str(tmp_path), mock_request, "2026-02"
        ).count()
        == 3
    )


def test_large_files_are_assigned_to_separate_partitions(spark):
    files = [(f"large{i}", 1 << 30) for i in range(37)] + [
        (f"tiny{i}", 10) for i in range(200)
    ]
    repartitioned_df = repartition_by_file_size(
        literal_frame(spark, files, "path STRING, size_bytes BIGINT")
    )
    rows = repartitioned_df.selectExpr("path", "spark_partition_id()").collect()
    assert (
        len(rows) == len(files)
        and len({partition for path, partition in rows if path.startswith("large")})
        == 37
    )


def test_default_requester_reads_urls(spark, tmp_path):
    write_files(tmp_path, {"a page.html": b"<p>"})
    df = literal_frame(
        spark,
        [(f"file://{tmp_path}/{name}",) for name in ("a page.html", "missing")],
        "url STRING",
    )
    assert_same_rows(
        probe_sizes(fetch_pages(df)).drop("url"), [("<p>", 3), (None, None)]
    )
