from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import (
    LARGE_INPUT_CONF,
    get_local_session,
    settings,
    write_dirty_copy,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return get_local_session()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def dirty_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_copy(Path(tiny_dir), tmp_path_factory.mktemp("dirty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_INPUT_CONF):
        yield
