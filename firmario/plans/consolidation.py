"""Consolidate a folder of zipped CSV shards into one table per record type."""

from __future__ import annotations

import uuid
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.layout import ORIGIN_COLUMNS, Layout
from firmario.operators.frames import literal_frame
from firmario.operators.joins import skew_join
from firmario.operators.manifests import route_files
from firmario.operators.profiling import column_totals
from firmario.register import REGISTER, read_table
from firmario.reporting import log, report_counts, report_problems
from firmario.session import run_concurrently
from firmario.sources import archives, paths
from firmario.sources.archives import (
    ACCEPTED,
    ARCHIVE_STATUSES,
    ShardScan,
    rejected_shards,
    scan_zipped_csv,
)
from firmario.sources.files import discover_archives
from firmario.sources.keyed_table import KeyedTable
from firmario.sources.tables import (
    output_table_path,
    scan_csv,
    table_path,
    write_csv,
    write_parquet,
)
from firmario.workspace import (
    materialize_and_count,
    materialize_if_large,
    new_output_path,
    scratch_scope,
)

AUDIT_FOLDER = "shard_audit"


def consolidate(
    spark: SparkSession, input_dir: str, output: str, layout: Layout = REGISTER
) -> DataFrame:
    """Consolidate the archives in a folder and its subfolders, and return the audit of those archives."""
    return consolidate_manifest(discover_archives(spark, input_dir), output, layout)


def consolidate_manifest(
    manifest: DataFrame,
    output: str,
    layout: Layout = REGISTER,
    keep_old_tables: bool = True,
) -> DataFrame:
    """Overwrite each table with all records from its accepted shards, and write and return the audit.

    Records are not trimmed or deduplicated. A table with no accepted shards keeps its existing output, or is
    emptied if ``keep_old_tables`` is false.
    """
    spark = manifest.sparkSession
    audit_path = paths.join(output, AUDIT_FOLDER)
    with scratch_scope(spark):
        scan = scan_zipped_csv(manifest, layout)
        audit = write_parquet(scan.audit, audit_path)
        report_problems("Rejected shard", rejected_shards(audit), audit_path)
        accepted = audit.filter(F.col("status") == ACCEPTED)
        accepted_counts = report_counts(
            "Accepted shards", accepted, "table_name", list(layout.tables)
        )
        skipped_tables = [
            name for name, n in accepted_counts.items() if keep_old_tables and not n
        ]
        tables_to_write = [
            name for name in accepted_counts if name not in skipped_tables
        ]
        run_concurrently(spark, partial(_write_table, scan, output), tables_to_write)
    if skipped_tables:
        log.warning(
            "Left as they were, for lack of an accepted shard: %s",
            ", ".join(skipped_tables),
        )
    return audit


def _write_table(scan: ShardScan, output: str, name: str) -> None:
    layout, records = scan.layout, scan.records(name)
    path = table_path(output, name, layout.output_format)
    if layout.output_format == "csv":
        write_csv(records.drop(*ORIGIN_COLUMNS), path, layout.dialect)
    else:
        write_parquet(
            (
                records
                if layout.tables[name].keep_origin
                else records.drop(*ORIGIN_COLUMNS)
            ),
            path,
        )


def read_consolidated(
    spark: SparkSession, folder: str, name: str, layout: Layout = REGISTER
) -> DataFrame:
    """Read a consolidated table, or return an empty DataFrame if it has never had an accepted shard."""
    table = layout.tables[name]
    path = table_path(folder, name, layout.output_format)
    is_csv = layout.output_format == "csv"
    schema = (
        table.schema_with_origin if table.keep_origin and not is_csv else table.schema
    )
    if not paths.exists(spark, path):
        return literal_frame(spark, [], schema)
    return (
        scan_csv(spark, path, schema, layout.dialect)
        if is_csv
        else spark.read.schema(schema).parquet(path)
    )


def consolidation_totals(
    audit: DataFrame, output: str, layout: Layout = REGISTER
) -> DataFrame:
    """Compute control totals: shard counts per table, and row, null and character counts per column."""
    tables = {
        name: read_consolidated(audit.sparkSession, output, name, layout)
        for name in layout.tables
    }
    totals = column_totals(
        {name: df.drop(*ORIGIN_COLUMNS) for name, df in tables.items()}
    )
    is_accepted = F.col("status") == ACCEPTED
    shard_counts = audit.groupBy("table_name").agg(
        F.count_if(is_accepted).alias("n_accepted"),
        F.count_if(~is_accepted).alias("n_rejected"),
    )
    columns = [
        "table_name",
        "column_name",
        "n_accepted",
        "n_rejected",
        "n_rows",
        "n_nulls",
        "n_chars",
    ]
    return totals.join(shard_counts, "table_name", "left").fillna(0).select(*columns)


def audit_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route each incoming file to its table and report whether it can be loaded.

    The ``reason`` column is included only in the stored audit.
    """
    audit = archives.audit_archives(read_table(spark, data_dir, "archives"), REGISTER)
    audit = write_parquet(audit, output_table_path(spark, output, "audit"))
    report_counts("Incoming files", audit, "status", ARCHIVE_STATUSES)
    return audit.drop("reason")


def find_copied_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicate shards within each table, whose records would be loaded twice."""
    shards = route_files(
        read_table(spark, data_dir, "archives"), REGISTER.tables
    ).dropna(subset="table_name")
    hashes = shards.filter(F.length("content") > 0).select(
        "path", "table_name", F.sha2("content", 256).alias("sha256")
    )
    hashes = materialize_if_large(hashes)
    join_keys = ["table_name", "sha256"]
    originals = hashes.groupBy(*join_keys).agg(F.min("path").alias("copy_of"))
    return (
        skew_join(hashes, originals, join_keys)
        .filter("path != copy_of")
        .select("path", "table_name", "copy_of")
    )


def consolidate_configured_layout(
    spark: SparkSession,
    data_dir: str,
    layout_file: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Consolidate the tables declared in a layout file, and return the first with its lineage columns.

    The default layout reads companies, parsing share capital as a number and recognizing common null markers.
    """
    layout = Layout.from_file(
        layout_file or resources.files(__package__) / "typed_companies.yaml"
    )
    output = output or new_output_path(spark, "configured")
    consolidate_manifest(read_table(spark, data_dir, "archives"), output, layout)
    table = next(iter(layout.tables.values()))
    consolidated = read_consolidated(spark, output, table.name, layout)
    consolidated = consolidated.withColumnsRenamed(
        dict(zip(ORIGIN_COLUMNS, ("path", "record_no")))
    )
    return consolidated.select(
        *consolidated.columns[len(table.columns) :], *table.column_names
    )


class ResumableConsolidation:
    """Incremental consolidation of one table, reading only new and changed shards on each run.

    Each run writes its records to a separate ``attempt`` partition, then upserts its shards into a ledger.
    Reads return a shard's rows only from the attempt recorded in the ledger, so a run can be safely
    interrupted at any point.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        table_name: str,
        layout: Layout = REGISTER,
    ) -> None:
        self.spark = spark
        self.layout = layout.only(table_name)
        self.table = layout.tables[table_name]
        self.records_folder = paths.join(output, "records")
        self.ledger = KeyedTable(spark, paths.join(output, "ledger"), ["path"])

    def run(self, input_dir: str) -> int:
        """Ingest shards with a new path or a changed size, and return the number processed."""
        with scratch_scope(self.spark):
            shards = route_files(
                discover_archives(self.spark, input_dir), self.layout.tables
            ).dropna()
            pending, n_pending = materialize_and_count(
                shards.join(self._finished(), ["path", "size_bytes"], "anti")
            )
            log.info("%d shards of %s are new or changed", n_pending, self.table.name)
            if n_pending:
                self._read(pending)
        return n_pending

    def records(self) -> DataFrame:
        """Return the consolidated table with its lineage columns."""
        schema = self.table.schema_with_origin
        if not self.ledger.exists():
            return literal_frame(self.spark, [], schema)
        all_records = self.spark.read.schema(
            f"{schema.toDDL()}, attempt STRING"
        ).parquet(self.records_folder)
        committed_attempts = self.ledger.read().selectExpr(
            "path AS source_file", "attempt"
        )
        return skew_join(
            all_records, committed_attempts, ["source_file", "attempt"], "semi"
        ).select(*schema.names)

    def shards(self) -> DataFrame:
        """Return each shard's latest run, whether that run accepted it, and its row count in the table."""
        counts = (
            self.records()
            .groupBy(F.col("source_file").alias("path"))
            .agg(F.count("*").alias("n_rows"))
        )
        entries = self._finished().select(
            "path", "last_run", (F.col("status") == ACCEPTED).alias("accepted")
        )
        return entries.join(counts, "path", "left").fillna({"n_rows": 0})

    def _read(self, shards: DataFrame) -> None:
        run_number = (self._finished().agg(F.max("last_run")).first()[0] or 0) + 1
        attempt_id = uuid.uuid4().hex
        scan = scan_zipped_csv(shards, self.layout)
        write_parquet(
            scan.records(self.table.name),
            paths.join(self.records_folder, f"attempt={attempt_id}"),
        )
        entries = scan.audit.select("path", "size_bytes", "status", "reason")
        self.ledger.upsert(
            entries.withColumns(
                {"last_run": F.lit(run_number), "attempt": F.lit(attempt_id)}
            )
        )
        report_problems(
            "Rejected shard", rejected_shards(scan.audit), self.ledger.folder
        )

    def _finished(self) -> DataFrame:
        if self.ledger.exists():
            return self.ledger.read()
        return literal_frame(
            self.spark,
            [],
            "path STRING, size_bytes BIGINT, status STRING, last_run INT",
        )


JOBS = [audit_archives, find_copied_shards, consolidate_configured_layout]
