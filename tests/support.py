"""Helpers for building test input."""

from __future__ import annotations

import csv
import io
import random
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmario.operators.frames import literal_frame
from firmario.operators.joins import HOT_KEY_SETTING
from firmario.register import CODE_LISTS, REGISTER, SCHEMAS
from firmario.session import build_session
from firmario.sizing import SMALL_INPUT_SETTING

# Force the large-input code paths on small tables: disable broadcasts, materialize intermediates and salt keys.
LARGE_INPUT_CONF = {
    SMALL_INPUT_SETTING: "0",
    HOT_KEY_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_local_session() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stop(*arguments: object) -> None:
    """Simulate an interruption when patched in place of a job step."""
    raise InterruptedError


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def make_register_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with a register table's schema, filling missing columns with null."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return literal_frame(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_tables(spark: SparkSession, folder: Path, **tables: list[dict]) -> str:
    for table, rows in tables.items():
        make_register_df(spark, table, rows).coalesce(1).write.parquet(
            str(folder / f"{table}.parquet"), "overwrite"
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_dirty_copy(source: Path, target: Path) -> str:
    """Copy the tables, injecting synthetic nulls, empty strings, whitespace padding, duplicates and a hot key."""
    rng = random.Random(7)
    hot_columns = {
        "empresas": ["razao_social"],
        "estabelecimentos": ["cnpj_basico", "municipio"],
        "socios": ["identificador_de_socio", "nome_do_socio", "cnpj_ou_cpf_do_socio"],
    }
    for name in sorted(SCHEMAS.keys() - CODE_LISTS):
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if name in hot_columns:
            hot_values = {column: rows[0][column] for column in hot_columns[name]}
            for row in rows[::3]:
                row.update(hot_values)
            if name != "socios":
                rows += [dict(row) for row in rng.choices(rows, k=len(rows) // 5)]
            for row in rng.sample(rows, len(rows) // 3):
                column = rng.choice(REGISTER.tables[name].column_names)
                row[column] = rng.choice([None, None, "", f" {row[column]}  "])
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def make_zip(*members: str, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for index, text in enumerate(members):
            archive.writestr(f"PART{index}.DAT", text.encode("latin1"))
    return buffer.getvalue()


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@dataclass
class Shard:
    path: str
    modified_at: datetime
    content: bytes
    table: str | None
    status: str
    records: list[tuple]


def _parse_shard(content: bytes, n_columns: int) -> tuple[str, list[tuple]]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        if len(archive.namelist()) != 1:
            return "member_count", []
        text = archive.read(archive.namelist()[0]).decode("latin1")
        records = [
            record
            for record in csv.reader(io.StringIO(text, ""), delimiter=";", strict=True)
            if record
        ]
    except (zipfile.BadZipFile, zlib.error):
        return "corrupt", []
    except csv.Error:
        return "unparsable", []
    if any(len(record) > n_columns for record in records):
        return "unparsable", []
    return "ok", [
        tuple(field or None for field in record + [""] * (n_columns - len(record)))
        for record in records
    ]


def read_shards(data_dir: str) -> list[Shard]:
    """Parse each file in the archives table using only the standard library."""
    shards = []
    for file in read_rows(data_dir, "archives"):
        name = file["path"].rpartition("/")[2]
        table = next(
            (
                t
                for t in REGISTER.tables
                if name.startswith(t.capitalize()) and name.endswith(".zip")
            ),
            None,
        )
        result = (
            _parse_shard(file["content"], len(REGISTER.tables[table].columns))
            if table
            else ("ignored", [])
        )
        shards.append(
            Shard(file["path"], file["modified_at"], file["content"], table, *result)
        )
    return shards


def group_records_by_table(shards: list[Shard]) -> dict[str, list[tuple]]:
    return {
        name: [row for shard in shards if shard.table == name for row in shard.records]
        for name in REGISTER.tables
    }


def expected_refresh_counts(shards: list[Shard]) -> list[tuple]:
    records = group_records_by_table(shards)
    company_ids = {record[0] for record in records["empresas"]} - {None}
    child_counts = Counter(
        table
        for table in ("estabelecimentos", "socios")
        for row in records[table]
        if row[0] in company_ids
    )
    return [
        ("transfer", "archives", sum(shard.path.endswith(".zip") for shard in shards)),
        *[("consolidate", table, len(rows)) for table, rows in records.items()],
        ("documents", "empresas", len(company_ids)),
        *[("documents", table, n) for table, n in child_counts.items()],
    ]


@cache
def plain_trigrams(text: str | None) -> set[str]:
    words = "".join(
        c if c.isalpha() or c.isdecimal() else " " for c in (text or "").lower()
    ).split()
    return {f"  {word} "[i : i + 3] for word in words for i in range(len(word) + 1)}


def reference_similarity(left: set[str], right: set[str]) -> float:
    return len(left & right) / max(len(left | right), 1)
