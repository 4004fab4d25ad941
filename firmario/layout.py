"""Layout definitions for a data dump: its tables, their positional columns and the CSV dialect."""

from __future__ import annotations

import codecs
from collections.abc import Mapping
from dataclasses import dataclass, replace
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

OUTPUT_FORMATS = ("parquet", "csv")
COLUMN_TYPES = {"string": StringType(), "str": StringType(), "float": DoubleType()}

# Lineage columns: each row's source shard and its record number within that shard.
ORIGIN_COLUMNS = ("source_file", "source_row")


@dataclass(frozen=True)
class Dialect:
    """CSV format options.

    In input shards, empty fields and ``null_markers`` are read as null, and records may end in LF or CRLF.
    ``line_end`` applies to consolidated CSV tables.
    """

    separator: str = ";"
    quote: str = '"'
    decimal_mark: str = ","
    encoding: str = "latin1"
    line_end: str = "\n"
    null_markers: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        codecs.lookup(self.encoding)
        for char in (self.separator, self.quote, self.decimal_mark):
            if len(char) != 1 or not char.isascii():
                raise ValueError(
                    f"Separator, quote and decimal mark must be one ASCII character: {char!r}"
                )

    @property
    def charset(self) -> str:
        """The encoding name in the form accepted by Spark's CSV data source."""
        name = codecs.lookup(self.encoding).name
        return {"iso8859-1": "ISO-8859-1", "ascii": "US-ASCII"}.get(name, name.upper())


@dataclass(frozen=True)
class ColumnLayout:
    """A raw column definition, with its name and maximum length in the relational table."""

    name: str
    relational_name: str
    type: str = "string"
    max_length: int | None = None

    def __post_init__(self) -> None:
        if self.type not in COLUMN_TYPES:
            raise ValueError(
                f"Unknown type {self.type!r} of column {self.name}; use {list(COLUMN_TYPES)}"
            )

    @property
    def data_type(self) -> DataType:
        return COLUMN_TYPES[self.type]


@dataclass(frozen=True)
class TableLayout:
    """A raw table definition. Its relational table has either a natural ``key`` or a surrogate ``serial_key``."""

    name: str
    relational_name: str
    columns: tuple[ColumnLayout, ...]
    key: tuple[str, ...] = ()
    serial_key: str | None = None
    is_lookup: bool = False
    keep_origin: bool = False

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def relational_names(self) -> list[str]:
        return [column.relational_name for column in self.columns]

    @property
    def limits(self) -> dict[str, int]:
        """Maximum lengths by raw column name, for columns that define one."""
        return {
            column.name: column.max_length
            for column in self.columns
            if column.max_length
        }

    @property
    def relational_limits(self) -> dict[str, int]:
        return {
            column.relational_name: column.max_length
            for column in self.columns
            if column.max_length
        }

    @property
    def relational_key(self) -> list[str]:
        column_mapping = dict(zip(self.column_names, self.relational_names))
        return (
            [self.serial_key]
            if self.serial_key
            else [column_mapping[name] for name in self.key]
        )

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )

    @property
    def schema_with_origin(self) -> StructType:
        file_column, row_column = ORIGIN_COLUMNS
        return self.schema.add(file_column, "string").add(row_column, "long")


@dataclass(frozen=True)
class Layout:
    """The table definitions of a dump, keyed by raw table name."""

    tables: Mapping[str, TableLayout]
    dialect: Dialect = Dialect()
    output_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.output_format not in OUTPUT_FORMATS:
            raise ValueError(
                f"Unknown output format {self.output_format!r}; use one of {OUTPUT_FORMATS}"
            )

    def only(self, *names: str) -> Layout:
        """Return a copy of the layout containing only the named tables."""
        return replace(self, tables={name: self.tables[name] for name in names})

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Layout:
        """Build and validate a layout; see ``register.yaml`` for all settings.

        A flat config is also accepted: ``csv_sep``, ``csv_dec``, ``csv_quote``, ``csv_enc``, ``export_format``,
        and ``dtypes`` with the column types of each table.
        """
        if "dtypes" in config:
            config = _nest_flat_config(config)
        dialect = dict(config.get("dialect", {}))
        dialect["null_markers"] = tuple(dialect.get("null_markers", ()))
        tables = {
            name: _parse_table_layout(name, table)
            for name, table in config["tables"].items()
        }
        return cls(tables, Dialect(**dialect), config.get("output_format", "parquet"))

    @classmethod
    def from_file(cls, file: str | Traversable) -> Layout:
        """Read a layout from a YAML file."""
        source = Path(file) if isinstance(file, str) else file
        return cls.from_dict(yaml.safe_load(source.read_text(encoding="utf-8")))


def _nest_flat_config(config: Mapping[str, Any]) -> dict[str, Any]:
    key_mapping = {
        "csv_sep": "separator",
        "csv_dec": "decimal_mark",
        "csv_quote": "quote",
        "csv_enc": "encoding",
    }
    return {
        "dialect": {
            setting: config[flat_key]
            for flat_key, setting in key_mapping.items()
            if flat_key in config
        },
        "output_format": config.get("export_format", "parquet").lower(),
        "tables": {
            table: {"columns": columns} for table, columns in config["dtypes"].items()
        },
    }


def _parse_column_layout(name: str, config: str | Mapping[str, Any]) -> ColumnLayout:
    settings = {"type": config} if isinstance(config, str) else config
    return ColumnLayout(name=name, **{"relational_name": name, **settings})


def _parse_table_layout(name: str, config: Mapping[str, Any]) -> TableLayout:
    settings = {"relational_name": name, **config}
    settings["columns"] = tuple(
        _parse_column_layout(*column) for column in config["columns"].items()
    )
    settings["key"] = tuple(config.get("key", ()))
    return TableLayout(name=name, **settings)
