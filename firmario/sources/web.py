"""Sites that publish snapshots: tasks fetch their listing pages and ask for the sizes of their files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from http.client import HTTPException, HTTPResponse
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame

from firmario.sizing import ensure_parallelism
from firmario.sources.files import Record, for_each_file
from firmario.workspace import materialize

TIMEOUT_SECONDS = 60

Requester = Callable[..., HTTPResponse]


def request_url(url: str, method: str = "GET") -> HTTPResponse:
    """Send a request. Pass a function of your own in its place to add a proxy or credentials."""
    escaped = quote(url, safe="%/:?#[]@!$&'()*+,;=")
    return urlopen(Request(escaped, method=method), timeout=TIMEOUT_SECONDS)


def _request_each_url(
    urls: DataFrame, column: str, data_type: str, ask: Callable[[str], object]
) -> DataFrame:
    def answer(row: Record) -> Iterator[Record]:
        try:
            value = ask(row["url"])
        except (OSError, HTTPException, ValueError, LookupError):
            value = None
        yield {**row, column: value}

    return materialize(
        for_each_file(
            ensure_parallelism(urls),
            answer,
            f"{urls.schema.toDDL()}, {column} {data_type}",
        )
    )


def fetch_pages(urls: DataFrame, request: Requester = request_url) -> DataFrame:
    """Add the ``html`` of each row's ``url``; null where the fetch failed."""

    def fetch(url: str) -> str:
        with request(url) as response:
            return response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )

    return _request_each_url(urls, "html", "STRING", fetch)


def probe_sizes(urls: DataFrame, request: Requester = request_url) -> DataFrame:
    """Add the ``size_bytes`` that the site states for each row's ``url``; null where it states none."""

    def probe(url: str) -> int:
        with request(url, "HEAD") as response:
            return int(response.headers.get("Content-Length", ""))

    return _request_each_url(urls, "size_bytes", "BIGINT", probe)
