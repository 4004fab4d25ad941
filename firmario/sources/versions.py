"""Publish multiple tables atomically: each version is a new folder, committed by writing a marker file."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from firmario.sources import paths

_VERSION_NAME_PATTERN = re.compile(r"version-([0-9]{8})")
_PUBLISHED_MARKER = "_PUBLISHED"


def _version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(match[1])
        for match in map(
            _VERSION_NAME_PATTERN.fullmatch, paths.list_child_names(spark, folder)
        )
        if match
    ]


def _version_path(folder: str, version: int) -> str:
    return paths.join(folder, f"version-{version:08d}")


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version folder and publish it as the current version if the block succeeds.

    Concurrent writers are not supported. Older and unpublished versions are never deleted.
    """
    version_path = _version_path(
        folder, max(_version_numbers(spark, folder), default=0) + 1
    )
    paths.make_folder(spark, version_path)
    yield version_path
    paths.touch(spark, paths.join(version_path, _PUBLISHED_MARKER))


def has_versions(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains any version, published or not."""
    return bool(_version_numbers(spark, folder))


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version."""
    for version in reversed(_version_numbers(spark, folder)):
        if paths.exists(
            spark, paths.join(_version_path(folder, version), _PUBLISHED_MARKER)
        ):
            return _version_path(folder, version)
    raise FileNotFoundError(f"No version has been published in {folder}")
