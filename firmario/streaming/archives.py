"""Ingest shards continuously as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmario.layout import Layout
from firmario.operators.frames import literal_frame
from firmario.register import REGISTER
from firmario.session import run_concurrently
from firmario.sources import paths
from firmario.sources.archives import rejected_shards, scan_zipped_csv
from firmario.sources.tables import write_parquet
from firmario.streaming.base import StreamingJob


class ShardIngest(StreamingJob):
    """Append each record of a table's shards exactly once, from a stream of manifest rows.

    Rejected shards are quarantined with a reason and do not fail the stream. Each micro-batch is written
    to its own folder, which is overwritten on replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_name: str,
        layout: Layout = REGISTER,
    ) -> None:
        super().__init__(spark, folder)
        self.layout = layout.only(table_name)
        self.table = layout.tables[table_name]
        self.quarantine_folder = paths.join(folder, "quarantine")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scan = scan_zipped_csv(batch_df, self.layout)
        outputs = {
            self.table_folder: scan.records(self.table.name),
            self.quarantine_folder: rejected_shards(scan.audit),
        }
        batch_name = f"batch-{batch_id:012d}"
        run_concurrently(
            self.spark,
            lambda folder: write_parquet(
                outputs[folder], paths.join(folder, batch_name)
            ),
            outputs,
        )

    def result(self) -> DataFrame:
        return self._read_batches(self.table_folder, self.table.schema_with_origin)

    def quarantine(self) -> DataFrame:
        """Return ``(path, status, reason)`` for every rejected shard."""
        schema = StructType.fromDDL("path STRING, status STRING, reason STRING")
        return self._read_batches(self.quarantine_folder, schema)

    def _read_batches(self, folder: str, schema: StructType) -> DataFrame:
        names = paths.list_child_names(self.spark, folder)
        batch_paths = [
            paths.join(folder, name) for name in names if name.startswith("batch-")
        ]
        # Micro-batches run sequentially, so only the last one can be incomplete.
        if batch_paths and not paths.is_complete(self.spark, batch_paths[-1]):
            batch_paths.pop()
        return (
            self.spark.read.schema(schema).parquet(*batch_paths)
            if batch_paths
            else literal_frame(self.spark, [], schema)
        )
