"""Path utilities built on the Hadoop FileSystem API, so they use the same file systems as Spark."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([folder.rstrip("/"), *parts])


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join(folder, "_SUCCESS"))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted child names of a folder of tables or versions, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if the path already exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder within a file system. The target must not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"Could not rename {path} to {target}")


class TemporaryFolder:
    """A randomly named folder that is deleted on application exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = join(parent, f"scratch-{uuid.uuid4().hex}")
        self._filesystem, self._made = _resolve(spark, self.path)
        self._filesystem.mkdirs(self._made)
        self._filesystem.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._filesystem.delete(self._made, True)
        self._filesystem.cancelDeleteOnExit(self._made)
