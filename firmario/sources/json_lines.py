"""Read and write documents as JSON Lines. A lines DataFrame has a ``line`` column and a ``line_id`` sort key."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from firmario.operators.frames import with_fields_evaluated_once
from firmario.operators.joins import skew_join
from firmario.operators.nesting import DOCUMENT_ID
from firmario.operators.ranking import top_k
from firmario.reporting import log
from firmario.sizing import ensure_parallelism
from firmario.sources.tables import replace_folder, write_parquet
from firmario.workspace import materialize, materialize_if_large

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unread",
}


def write_jsonl(documents: DataFrame, path: str) -> None:
    """Overwrite a directory with one JSON document per line, including null fields."""
    replace_folder(
        documents.sparkSession,
        path,
        partial(documents.write.json, ignoreNullFields=False),
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file or directory; ``line_id`` sorts by file and position. Raise if the path is missing."""
    line_id = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("sequence"),
    )
    return spark.read.text(path).select(
        line_id.alias("line_id"), F.col("value").alias("line")
    )


def prune_schema(data_type: DataType, field_paths: Sequence[str]) -> DataType:
    """Prune a nested schema to the given dotted field paths, so that only those fields are parsed."""
    if "" in field_paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, field_paths))
    subpaths: dict[str, list[str]] = {}
    for name, _, subpath in (path.partition(".") for path in field_paths):
        subpaths.setdefault(name, []).append(subpath)
    return StructType(
        [
            StructField(name, prune_schema(data_type[name].dataType, subpaths[name]))
            for name in subpaths
        ]
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed ``document`` and a ``fault`` column: blank, malformed, no_id, or null for a valid line."""
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the line in an array
    # between two random sentinels, which the input cannot predict or spoof.
    sentinel = uuid.uuid4().int >> 66
    wrapped = F.concat(
        F.lit(f'{{"_values":[{{"_mark":{sentinel}}},'),
        "line",
        F.lit(f',{{"_mark":{sentinel}}}]}}'),
    )
    element_schema = StructType(list(schema)).add("_mark", "long")
    envelope = (
        StructType().add("_values", ArrayType(element_schema)).add("_unread", "string")
    )
    df = with_fields_evaluated_once(
        ensure_parallelism(lines), F.from_json(wrapped, envelope, _STRICT_JSON_OPTIONS)
    )
    document = F.get("_values", 1).dropFields("_mark")
    has_sentinels = (F.get("_values._mark", 0) == sentinel) & (
        F.get("_values._mark", 2) == sentinel
    )
    # A field type mismatch also populates the corrupt record column, even though the line is valid JSON.
    is_json = F.isnull("_unread") | F.try_parse_json("_unread").isNotNull()
    is_object = is_json & has_sentinels & document.isNotNull()
    error_code = (
        F.when(is_object, F.when(document[DOCUMENT_ID].isNull(), "no_id"))
        .when(F.trim("line") == "", "blank")
        .otherwise("malformed")
    )
    return df.select(
        *lines.columns,
        F.when(is_object, document).alias("document"),
        error_code.alias("fault"),
    )


def read_documents(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the first valid document for each ``_id``, with its line size in ``line_bytes``."""
    valid_df = parse_lines(lines, schema).filter(F.isnull("fault"))
    documents = valid_df.select(
        "line_id", "document.*", F.octet_length("line").alias("line_bytes")
    )
    return top_k(documents, [F.col("line_id")], 1, by=[DOCUMENT_ID]).drop(
        "line_id", "place"
    )


@dataclass(frozen=True)
class DocumentLoad:
    """Load result: the stored ``documents``, and ``outcomes`` with each line's ``line_id``, ``status`` and ``_id``."""

    documents: DataFrame
    outcomes: DataFrame


def load_documents(
    lines: DataFrame,
    schema: StructType,
    table_dir: str,
    quarantine_dir: str,
    key_cols: Sequence[str] = (DOCUMENT_ID,),
) -> DocumentLoad:
    """Overwrite a nested Parquet table with the first document for each key, and quarantine rejected lines.

    Only keys are shuffled to find duplicates; the documents are not shuffled as long as duplicates are few.
    """
    parsed_df = materialize(parse_lines(lines, schema))
    key_struct = F.struct(
        *[F.col("document")[field].alias(field) for field in key_cols]
    )
    keyed_df = parsed_df.withColumn("_key", F.when(F.isnull("fault"), key_struct))
    key_stats = (
        keyed_df.dropna(subset="_key")
        .groupBy("_key")
        .agg(F.min("line_id").alias("_first"), F.count("*").alias("n"))
    )
    duplicate_keys = materialize_if_large(key_stats.filter("n > 1").drop("n"))
    status = F.coalesce(
        "fault",
        F.when(F.col("line_id") > F.col("_first"), "duplicate"),
        F.lit("loaded"),
    )
    status_df = skew_join(keyed_df, duplicate_keys, ["_key"], "left").withColumn(
        "status", status
    )

    documents = write_parquet(
        status_df.filter("status = 'loaded'").select("document.*"), table_dir
    )
    write_parquet(
        status_df.filter("status NOT IN ('loaded', 'blank')").select(
            *lines.columns, "status"
        ),
        quarantine_dir,
    )
    log.info("Loaded %d documents into %s", documents.count(), table_dir)
    return DocumentLoad(
        documents, status_df.select("line_id", "status", f"document.{DOCUMENT_ID}")
    )
