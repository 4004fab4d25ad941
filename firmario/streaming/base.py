"""Streaming sources with explicit schemas, and base classes that manage the query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmario.operators.manifests import ARCHIVE_SUFFIX
from firmario.register import SCHEMAS
from firmario.sources import paths
from firmario.sources.keyed_table import KeyedTable
from firmario.workspace import scratch_scope

FILES_PER_BATCH = 1_000


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the schema of the named table."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def watch_archives(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a manifest of the archives that land in a folder. Files must be non-empty and moved in atomically."""
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    options = {"recursiveFileLookup": True, "pathGlobFilter": f"*{ARCHIVE_SUFFIX}"}
    files_df = spark.readStream.load(
        folder, "binaryFile", schema, maxFilesPerTrigger=files_per_batch, **options
    )
    relative_path = F.substr("path", F.lit(len(paths.absolute(spark, folder)) + 2))
    location = F.col("_metadata.file_path")
    return files_df.select(
        relative_path.alias("path"),
        location.alias("location"),
        F.col("length").alias("size_bytes"),
    )


class StreamingJob(ABC):
    """Base class for streaming jobs that update an output table with each micro-batch."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table_folder = paths.join(folder, "table")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, including any stateful ones."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.foreachBatch(self._run_batch).start(
            checkpointLocation=paths.join(self.folder, "progress")
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(stream_df).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)


class UpsertingJob(StreamingJob):
    """A streaming job that upserts each micro-batch into a table with one row per ``key``."""

    key: list[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, self.table_folder, self.key)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()
