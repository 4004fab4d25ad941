"""Distributed file operations: executors list, open and copy files, and only file metadata is shuffled.

A manifest has a relative ``path``, a ``location`` (URI) and ``size_bytes`` per file. Spark's ``binaryFile``
source is not used because it omits the empty files left by failed downloads and loads entire files into memory.
"""

from __future__ import annotations

import hashlib
import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from http.client import HTTPException
from itertools import islice
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmario.operators.frames import literal_frame
from firmario.operators.manifests import ARCHIVE_SUFFIX
from firmario.sources import paths
from firmario.workspace import materialize

MIN_BYTES_PER_TASK = 1 << 20
MAX_BYTES_PER_TASK = 64 << 20
OPEN_COST_BYTES = 4 << 10
COPY_STATUSES = ("downloaded", "skipped", "failed")

_MANIFEST_SCHEMA = "path STRING, location STRING, size_bytes BIGINT"
_COPY_RESULT_SCHEMA = (
    "path STRING, status STRING, size_bytes BIGINT, sha256 STRING, error STRING"
)
_COPY_BUFFER_BYTES = 1 << 20
_FILES_PLACED_PER_TASK = 16

Record = dict[str, Any]
Opener = Callable[[str], BinaryIO]


def for_each_file(
    manifest: DataFrame,
    process_file: Callable[[Record], Iterable[Record]],
    schema: str,
    rows_per_batch: int = 1_000,
) -> DataFrame:
    """Apply ``process_file`` to each manifest row on the executors and stream the resulting rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for file in batch.to_pylist()
            for result in process_file(file)
        )
        while rows := list(islice(results, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return manifest.mapInArrow(process_batches, spark_schema)


def repartition_by_file_size(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest by file size, giving each large file its own task and balancing the smaller ones."""
    cost = F.coalesce("size_bytes", F.lit(MAX_BYTES_PER_TASK)) + OPEN_COST_BYTES
    total_cost = (
        manifest.agg(F.sum(F.least(cost, F.lit(MAX_BYTES_PER_TASK)))).first()[0] or 1
    )
    n_cores = manifest.sparkSession.sparkContext.defaultParallelism
    bytes_per_task = min(
        max(math.ceil(total_cost / n_cores), MIN_BYTES_PER_TASK), MAX_BYTES_PER_TASK
    )
    n_tasks = math.ceil(total_cost / bytes_per_task)
    weight = F.least(cost, F.lit(bytes_per_task))
    # Hashing spreads tiny files evenly. There are only a few larger files per task, so one window can cover them all.
    hash_bucket = F.when(
        cost * _FILES_PLACED_PER_TASK < bytes_per_task,
        F.pmod(F.xxhash64("path"), F.lit(n_tasks)),
    )
    window = (
        Window.partitionBy(hash_bucket)
        .orderBy(cost.desc(), "path")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_id = F.coalesce(
        hash_bucket, F.floor((F.sum(weight).over(window) - weight) / bytes_per_task)
    ).cast("int")
    return (
        manifest.withColumn("_task", partition_id)
        .repartitionById(n_tasks, "_task")
        .drop("_task")
    )


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path, for use on executors."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


def open_file(location: str) -> BinaryIO:
    """Open a URI for random-access reading."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _list_entry(entry: Record, recursive: bool) -> Iterator[Record]:
    """Yield a file entry unchanged, or list the contents of a directory (an entry with a null size)."""
    if entry["size_bytes"] is not None:
        yield entry
        return
    filesystem, folder = resolve_filesystem(entry["location"])
    for info in filesystem.get_file_info(fs.FileSelector(folder, recursive=recursive)):
        if info.is_file or (info.type == fs.FileType.Directory and not recursive):
            relative_path = posixpath.relpath(info.path, folder)
            yield {
                "path": posixpath.join(entry["path"], relative_path),
                "location": paths.join(entry["location"], quote(relative_path)),
                "size_bytes": info.size if info.is_file else None,
            }


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list a directory in parallel and return a point-in-time manifest."""
    if not paths.exists(spark, root):
        raise FileNotFoundError(root)
    root_df = literal_frame(
        spark, [("", paths.to_uri(spark, root), None)], _MANIFEST_SCHEMA
    )
    top_level_df = for_each_file(
        root_df, partial(_list_entry, recursive=False), _MANIFEST_SCHEMA
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return materialize(
        for_each_file(
            repartitioned_df, partial(_list_entry, recursive=True), _MANIFEST_SCHEMA
        )
    )


def discover_archives(spark: SparkSession, root: str) -> DataFrame:
    """Return a manifest of all files under ``root`` whose names end in ``.zip`` (case-sensitive)."""
    return list_files(spark, root).filter(F.col("path").endswith(ARCHIVE_SUFFIX))


def _digest(source: BinaryIO, sink: BinaryIO | None = None) -> Record:
    checksum, size = hashlib.sha256(), 0
    while chunk := source.read(_COPY_BUFFER_BYTES):
        checksum.update(chunk)
        size += len(chunk)
        if sink is not None:
            sink.write(chunk)
    return {"size_bytes": size, "sha256": checksum.hexdigest()}


def _copy(file: Record, target_uri: str, opener: Opener) -> Record:
    """Copy to a unique temporary file and rename it, so that the target is never partially written."""
    filesystem, path = resolve_filesystem(target_uri)
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.part")
    filesystem.create_dir(folder)
    try:
        with opener(file["location"]) as source, filesystem.open_output_stream(
            temp_path
        ) as sink:
            result = _digest(source, sink)
        if file["size_bytes"] and result["size_bytes"] != file["size_bytes"]:
            raise OSError(
                f"Received {result['size_bytes']} of {file['size_bytes']} bytes"
            )
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    return result


def _transfer_file(
    file: Record, folder: str, opener: Opener, verify_skipped: bool
) -> Iterator[Record]:
    target_uri = paths.join(folder, quote(file["path"]))
    try:
        if not file["skip"]:
            result = {"status": "downloaded", **_copy(file, target_uri, opener)}
        elif verify_skipped:
            with open_file(target_uri) as existing_file:
                result = {"status": "skipped", **_digest(existing_file)}
        else:
            result = {"status": "skipped", "size_bytes": file["size_bytes"]}
    except (OSError, HTTPException) as error:
        result = {"status": "failed", "error": str(error)}
    yield {"path": file["path"], **result}


def copy_files(
    manifest: DataFrame,
    folder: str,
    opener: Opener = open_file,
    verify_skipped: bool = False,
) -> DataFrame:
    """Copy each file in a manifest to its ``path`` under ``folder``, unless its ``skip`` column is true.

    Returns ``(path, status, size_bytes, sha256, error)``. A failed copy leaves no partial file and does not
    stop the others. Skipped files are read to compute their checksum only if ``verify_skipped`` is set.
    """
    target_uri = paths.to_uri(manifest.sparkSession, folder)
    transfer_fn = partial(
        _transfer_file, folder=target_uri, opener=opener, verify_skipped=verify_skipped
    )
    return materialize(
        for_each_file(
            repartition_by_file_size(manifest), transfer_fn, _COPY_RESULT_SCHEMA
        )
    )
