"""Split a CSV stream into blocks of complete records, so that multiple tasks can parse one shard."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from contextlib import suppress
from typing import TextIO

import numpy as np
import pyarrow as pa
from pyarrow import csv

from firmario.layout import Dialect

BLOCK_CHARS = 1 << 20

_BARE_CARRIAGE_RETURN = re.compile(rb"\r(?!\n)")


class UnparsableCsv(ValueError):
    """Raised when the input has an unclosed quote or a record with too many fields."""


class CsvBlocks:
    """CSV splitter and parser for one table and dialect. A quote is only special at the start of a field."""

    def __init__(self, columns: Sequence[str], dialect: Dialect) -> None:
        self.dialect = dialect
        self.schema = pa.schema([(name, pa.string()) for name in columns])
        sep = re.escape(dialect.separator)
        quote = re.escape(dialect.quote)
        quoted = f"{quote}[^{quote}]*+{quote}"
        field = rf"(?:{quoted})*+(?!{quote})[^{sep}\n]*+"
        # Try the common case (every field present and quoted) first, as it matches much faster.
        fast_pattern = sep.join([quoted] * len(columns)) + r"\r?\n"
        general_pattern = rf"{field}(?:{sep}{field}){{0,{len(columns) - 1}}}+\n"
        self._record_or_rest = re.compile(
            rf"(?:\r?\n)*+(?:({fast_pattern}|{general_pattern})|(.*))", re.DOTALL
        )
        self._overlong = re.compile(rf"(?:{field}{sep}){{{len(columns)}}}")
        self._open_quote = re.compile(
            rf"(?:{field}{sep})*+(?:{quoted})*+{quote}[^{quote}]*+"
        )
        self._field = re.compile(rf"((?:{quoted})*+)([^{sep}\n]*?)({sep}|\r?\n)")

    def cut(
        self, stream: TextIO, block_chars: int = BLOCK_CHARS
    ) -> Iterator[list[str]]:
        """Yield blocks of complete records from a stream, skipping blank lines."""
        buffer, eof = "", False
        while not eof:
            size = max(block_chars, len(buffer))
            chunk = (
                self._read_to_a_quote(stream, size)
                if self._open_quote.fullmatch(buffer)
                else stream.read(size)
            )
            eof = not chunk
            matches = self._record_or_rest.findall(buffer + (chunk or "\n"))
            records = [record for record, _ in matches if record]
            buffer = "".join(tail for _, tail in matches[len(records) :])
            if records:
                yield records
            if self._overlong.match(buffer):
                raise UnparsableCsv(f"more than {len(self.schema)} fields")

    def _read_to_a_quote(self, stream: TextIO, chunk_chars: int) -> str:
        """Read until a chunk contains a quote. Buffered chunks are compressed, as the open quote may never close."""
        compressed_chunks = []
        while self.dialect.quote not in (chunk := stream.read(chunk_chars)):
            if not chunk:
                raise UnparsableCsv("unclosed quote")
            compressed_chunks.append(zlib.compress(chunk.encode(), 1))
        return "".join(
            [*(zlib.decompress(part).decode() for part in compressed_chunks), chunk]
        )

    def _parse_with_arrow(self, block: bytes, null_values: list[str]) -> pa.Table:
        """Parse a block with Arrow. It rejects short records, so pad and parse them separately, then restore order."""
        separator = self.dialect.separator
        quote = self.dialect.quote
        padded_rows = {}

        def pad_short_row(record: csv.InvalidRow) -> str:
            n_missing = record.expected_columns - record.actual_columns
            padded_rows[record.number - 1] = f"{record.text}{separator * n_missing}\n"
            return "skip" if n_missing > 0 else "error"

        table = csv.read_csv(
            pa.BufferReader(block),
            csv.ReadOptions(
                column_names=self.schema.names, block_size=len(block), use_threads=False
            ),
            csv.ParseOptions(
                delimiter=separator,
                quote_char=quote,
                newlines_in_values=True,
                invalid_row_handler=pad_short_row,
            ),
            csv.ConvertOptions(
                column_types=self.schema,
                null_values=null_values,
                strings_can_be_null=True,
            ),
        )
        if not padded_rows:
            return table
        is_short = np.isin(np.arange(len(table) + len(padded_rows)), list(padded_rows))
        merged = pa.concat_tables(
            [
                table,
                self._parse_with_arrow(
                    "".join(padded_rows.values()).encode(), null_values
                ),
            ]
        )
        return merged.take(np.argsort(np.argsort(is_short, kind="stable")))

    def parse(self, block: bytes) -> pa.Table:
        """Parse a UTF-8 block into an Arrow table. Empty fields, missing fields and null markers become null."""
        separator = self.dialect.separator
        quote = self.dialect.quote
        null_values = ["", *self.dialect.null_markers]
        # Arrow would treat a bare carriage return as a record terminator.
        if not _BARE_CARRIAGE_RETURN.search(block):
            with suppress(pa.ArrowInvalid):
                return self._parse_with_arrow(block, null_values)
        rows, values = [], []
        for quoted, unquoted, terminator in self._field.findall(block.decode()):
            value = quoted[1:-1].replace(quote * 2, quote) + unquoted
            values.append(None if value in null_values else value)
            if terminator != separator:
                rows.append(dict(zip(self.schema.names, values)))
                values = []
        return pa.Table.from_pylist(rows, self.schema)
