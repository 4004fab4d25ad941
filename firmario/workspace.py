"""Materialize intermediate tables in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from firmario.session import is_local
from firmario.sizing import is_small_input
from firmario.sources import paths

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_temp_folder: ContextVar[paths.TemporaryFolder | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmario-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, for jobs run without an explicit output path."""
    return paths.join(get_shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


@cache
def _get_session_temp_folder(spark: SparkSession, parent: str) -> paths.TemporaryFolder:
    return paths.TemporaryFolder(spark, parent)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized within the block when it exits, rather than on application exit."""
    temp_folder = paths.TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_temp_folder.set(temp_folder)
    try:
        yield
    finally:
        _scoped_temp_folder.reset(token)
        temp_folder.remove()


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Write the DataFrame to the shared folder and read it back.

    This truncates the lineage, makes generated IDs stable, and gives downstream joins accurate size statistics.
    """
    spark = df.sparkSession
    temp_folder = _scoped_temp_folder.get() or _get_session_temp_folder(
        spark, get_shared_folder(spark)
    )
    path = paths.join(temp_folder.path, uuid.uuid4().hex)
    df.write.options(**write_options).option(
        paths.SUCCESS_MARKER_OPTION, "false"
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as each job finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and delete its shuffle files without waiting for garbage collection."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def materialize_result(
    spark: SparkSession, job: Callable[[], DataFrame], **write_options: str
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, job(), **write_options)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows, or only those matching ``condition`` if given."""
    materialized_df = materialize(df)
    return (
        materialized_df,
        (
            materialized_df if condition is None else materialized_df.filter(condition)
        ).count(),
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame unless its input is small enough that recomputing it is cheaper."""
    return df if is_small_input(df) else materialize(df)
