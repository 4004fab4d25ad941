"""Upserts on plain Parquet."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmario.operators.frames import union_all
from firmario.operators.ranking import greatest_per_key
from firmario.sizing import input_bytes
from firmario.sources import paths

TOMBSTONE_COLUMN = "_removed"
# Compact into a new full snapshot once the changes reach this fraction of the current snapshot's size.
COMPACTION_RATIO = 0.25

# Each directory holds a full snapshot, one upsert's changes, or the merged changes since the last snapshot.
_FOLDER_NAME_PATTERN = re.compile(r"[0-9]{8}-(full|changes|merged)")


class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as a full snapshot plus subsequent changes.

    Every write goes to a new numbered directory and is visible only once complete, so an interrupted job leaves
    the previous version readable. An upsert's cost is proportional to its changes, which are merged after
    ``max_changes`` upserts. Concurrent writers are not supported. No files are deleted: see :meth:`superseded_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        sort_by: Sequence[Column | str] = (),
        max_changes: int = 8,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.sort_by = list(sort_by)
        self.max_changes = max_changes
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current_folders())

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the returned DataFrame."""
        snapshot, changes = self._full_and_changes()
        if changes is None:
            return snapshot
        unchanged_df = snapshot.join(changes, self.key, "anti")
        return (
            changes.filter(~F.col(TOMBSTONE_COLUMN))
            .selectExpr(*snapshot.columns)
            .unionByName(unchanged_df)
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as a new full snapshot."""
        self._write(df, "full")
        self._schema = df.schema

    def upsert(self, changes: DataFrame) -> None:
        """Insert or update one row per key; a row whose optional ``_removed`` column is true deletes its key."""
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        n_folders = len(self._current_folders())
        if n_folders == 0:
            self.replace(
                changes.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            )
        else:
            self._write(changes, "changes")
        if n_folders >= self.max_changes:
            self._merge_changes()

    def superseded_folders(self) -> list[str]:
        """Return obsolete directories, which can be deleted once no job is reading them."""
        current = self._current_folders()
        return [
            folder
            for folder in self._all_folders()
            if current and folder < current[-1] and folder not in current
        ]

    def _merge_changes(self) -> None:
        snapshot, changes = self._full_and_changes()
        if input_bytes(changes) < COMPACTION_RATIO * input_bytes(snapshot):
            self._write(changes, "merged")
        else:
            self.replace(self.read())

    def _full_and_changes(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest full snapshot and the latest change per key since then (``None`` if there are none)."""
        folders = self._current_folders()
        if not folders:
            raise FileNotFoundError(f"No complete version in {self.folder}")
        if self._schema is None:
            self._schema = self.spark.read.parquet(folders[0]).schema
        snapshot = self.spark.read.schema(self._schema).parquet(folders[0])
        reader = self.spark.read.schema(
            StructType(list(self._schema)).add(TOMBSTONE_COLUMN, "boolean")
        )
        upserts = [reader.parquet(folder) for folder in folders[1:]]
        if len(upserts) <= 1:
            return snapshot, next(iter(upserts), None)
        sequenced_df = union_all(
            changes.withColumn("_order", F.lit(i)) for i, changes in enumerate(upserts)
        )
        return snapshot, greatest_per_key(sequenced_df, self.key, ["_order"]).drop(
            "_order"
        )

    def _all_folders(self) -> list[str]:
        names = filter(
            _FOLDER_NAME_PATTERN.fullmatch,
            paths.list_child_names(self.spark, self.folder),
        )
        return [paths.join(self.folder, name) for name in names]

    def _current_folders(self) -> list[str]:
        current: list[str] = []
        for folder in reversed(self._all_folders()):
            is_snapshot = folder.endswith("-full")
            was_merged = (
                bool(current) and current[0].endswith("-merged") and not is_snapshot
            )
            if not was_merged and paths.is_complete(self.spark, folder):
                current.insert(0, folder)
                if is_snapshot:
                    break
        return current

    def _write(self, df: DataFrame, kind: str) -> None:
        existing_versions = [
            int(folder.rpartition("/")[2].partition("-")[0])
            for folder in self._all_folders()
        ]
        folder = paths.join(
            self.folder, f"{max(existing_versions, default=0) + 1:08d}-{kind}"
        )
        sorted_df = df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
        sorted_df.write.option(paths.SUCCESS_MARKER_OPTION, "true").parquet(folder)
