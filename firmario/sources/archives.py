"""Read shards, which are ZIP archives containing a single headerless CSV file.

A compressed member is not splittable, and one shard may contain much of a table. The task reading a shard
therefore does only the cheap steps: it decompresses and validates the member, then stages it in the shared
directory as blocks of complete records. Blocks from accepted shards are then parsed and written in parallel.
This also makes each shard's load atomic, as an error in the last record is detected before any row is parsed.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmario.functions.values import number
from firmario.layout import ORIGIN_COLUMNS, Layout
from firmario.operators.joins import skew_join
from firmario.operators.manifests import route_files
from firmario.sizing import ensure_parallelism
from firmario.sources.csv_blocks import BLOCK_CHARS, CsvBlocks, UnparsableCsv
from firmario.sources.files import (
    Record,
    repartition_by_file_size,
    for_each_file,
    open_file,
)
from firmario.workspace import materialize, materialize_if_large

ACCEPTED, IGNORED = "ok", "ignored"
REJECTION_STATUSES = ("corrupt", "member_count", "unparsable")
ARCHIVE_STATUSES = (ACCEPTED, IGNORED, *REJECTION_STATUSES)

_AUDIT_COLUMNS = ["path", "table_name", "status", "n_rows", "size_bytes", "reason"]
_UNPACKED_SCHEMA = (
    "path STRING, table_name STRING, status STRING, n_rows BIGINT, size_bytes BIGINT, reason STRING, "
    "first_row BIGINT, block BINARY"
)
# Exceptions that zipfile raises for corrupt, encrypted or unsupported archives.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
    OverflowError,
)
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"
_MAX_IN_MEMORY_BYTES = 1 << 20
_BLOCKS_PER_BATCH = 8
# Small row groups let the scan split a single shard's blocks across tasks.
_BLOCK_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}


class _ShardRejected(Exception):
    """Raised with ``(status, reason)`` when a shard fails validation."""


def _iter_record_blocks(
    archive_file: BinaryIO, blocks: CsvBlocks
) -> Iterator[list[str]]:
    """Yield a shard's records in blocks. Storage errors propagate so that Spark retries the task."""
    try:
        with zipfile.ZipFile(archive_file) as archive:
            members = archive.infolist()
            if len(members) != 1:
                raise _ShardRejected("member_count", f"{len(members)} members")
            if not 0 <= members[0].header_offset < archive.start_dir:
                raise _ShardRejected("corrupt", "the member lies outside the file")
            with archive.open(members[0]) as member:
                stream = io.TextIOWrapper(member, blocks.dialect.encoding, newline="")
                try:
                    yield from blocks.cut(stream)
                except (UnparsableCsv, UnicodeDecodeError) as error:
                    # Invalid text may be caused by corruption, so read to the end to verify the checksum.
                    while member.read(BLOCK_CHARS):
                        pass
                    raise _ShardRejected("unparsable", str(error)) from error
    except _CORRUPTION_ERRORS as error:
        raise _ShardRejected("corrupt", str(error)) from error
    except OSError as error:
        if str(error) != _BZIP2_CORRUPTION_MESSAGE:
            raise
        raise _ShardRejected("corrupt", str(error)) from error


def _open_archive(file: Record) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    if file["size_bytes"] > _MAX_IN_MEMORY_BYTES:
        return open_file(file["location"])
    # zipfile seeks before the start of very small files, which only an in-memory buffer tolerates.
    with open_file(file["location"]) as source:
        return io.BytesIO(source.read())


def _unpack(
    file: Record, tables: Mapping[str, CsvBlocks], keep_blocks: bool
) -> Iterator[Record]:
    """Yield one row per block of a shard if ``keep_blocks`` is set, then a final row with the file's status."""
    shard_info = {"path": file["path"], "table_name": file["table_name"]}
    status, reason, n_rows = IGNORED, None, 0
    if file["table_name"] is not None:
        try:
            with _open_archive(file) as source:
                for records in _iter_record_blocks(source, tables[file["table_name"]]):
                    if keep_blocks:
                        yield {
                            **shard_info,
                            "first_row": n_rows + 1,
                            "block": "".join(records).encode(),
                        }
                    n_rows += len(records)
            status = ACCEPTED
        except _ShardRejected as rejection:
            (status, reason), n_rows = rejection.args, 0
    yield {
        **shard_info,
        "status": status,
        "n_rows": n_rows,
        "size_bytes": file["size_bytes"],
        "reason": reason,
    }


def _unpack_all(manifest: DataFrame, layout: Layout, keep_blocks: bool) -> DataFrame:
    routed_df = route_files(manifest, layout.tables)
    if "content" in manifest.columns:
        content = F.when(F.isnotnull("table_name"), F.col("content")).alias("content")
        files = ensure_parallelism(
            routed_df.select(
                "path", "table_name", F.length("content").alias("size_bytes"), content
            )
        )
    else:
        files = repartition_by_file_size(
            routed_df.select("path", "table_name", "size_bytes", "location")
        )
    parsers = {
        name: CsvBlocks(table.column_names, layout.dialect)
        for name, table in layout.tables.items()
    }
    unpack_fn = partial(_unpack, tables=parsers, keep_blocks=keep_blocks)
    # Cluster blocks by table so that scans for other tables can skip them.
    return for_each_file(
        files.sortWithinPartitions("table_name"),
        unpack_fn,
        _UNPACKED_SCHEMA,
        _BLOCKS_PER_BATCH,
    )


def _parse_blocks(
    batches: Iterator[pa.RecordBatch], blocks: CsvBlocks
) -> Iterator[pa.RecordBatch]:
    file_column, row_column = ORIGIN_COLUMNS
    for batch in batches:
        for path, first_row, block in zip(*batch.columns):
            table = blocks.parse(block.as_py())
            table = table.append_column(file_column, pa.repeat(path, table.num_rows))
            table = table.append_column(
                row_column, pa.array(np.arange(table.num_rows) + first_row.as_py())
            )
            yield from table.to_batches()


@dataclass(frozen=True)
class ShardScan:
    """Result of a single pass over a manifest's shards, exposing the ``audit`` and each table's records."""

    layout: Layout
    audit: DataFrame
    blocks: DataFrame

    def records(self, table_name: str) -> DataFrame:
        """Return the records from a table's accepted shards, with ``source_file`` and ``source_row`` appended."""
        table = self.layout.tables[table_name]
        dialect = self.layout.dialect
        table_filter = F.col("table_name") == table_name
        rejected_df = materialize_if_large(
            rejected_shards(self.audit.filter(table_filter))
        )
        blocks = skew_join(
            self.blocks.filter(table_filter),
            rejected_df.select("path"),
            ["path"],
            "anti",
        )
        file_column, row_column = ORIGIN_COLUMNS
        string_ddl = ", ".join(
            f"`{name}` STRING" for name in [*table.column_names, file_column]
        )
        parse_fn = partial(_parse_blocks, blocks=CsvBlocks(table.column_names, dialect))
        df = blocks.select("path", "first_row", "block").mapInArrow(
            parse_fn, f"{string_ddl}, {row_column} BIGINT"
        )
        numeric_cols = [
            column.name for column in table.columns if column.type == "float"
        ]
        return df.withColumns(
            {
                name: number(name, "double", dialect.decimal_mark)
                for name in numeric_cols
            }
        )


def scan_zipped_csv(manifest: DataFrame, layout: Layout) -> ShardScan:
    """Read every shard in a manifest once.

    The manifest must have a ``path`` per file, plus either ``location`` and ``size_bytes``, or ``content``.
    """
    unpacked_df = materialize(
        _unpack_all(manifest, layout, keep_blocks=True), **_BLOCK_PARQUET_OPTIONS
    )
    audit = materialize_if_large(
        unpacked_df.dropna(subset="status").select(*_AUDIT_COLUMNS)
    )
    blocks = unpacked_df.dropna(subset="first_row").select(
        "path", "table_name", "first_row", "block"
    )
    return ShardScan(layout, audit, blocks)


def audit_archives(manifest: DataFrame, layout: Layout) -> DataFrame:
    """Return ``(path, table_name, status, n_rows, size_bytes, reason)`` per file, without storing any records."""
    return _unpack_all(manifest, layout, keep_blocks=False).select(*_AUDIT_COLUMNS)


def rejected_shards(audit: DataFrame) -> DataFrame:
    """Return ``(path, status, reason)`` for each rejected shard in an audit."""
    return audit.filter(F.col("status").isin(*REJECTION_STATUSES)).select(
        "path", "status", "reason"
    )
