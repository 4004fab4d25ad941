"""Monthly refresh pipeline: transfer and consolidate archives, then export and load company documents.

Each stage checkpoints its counts on completion and is skipped when the same month is rerun.
A month's output depends only on that month's archives, even if earlier months left files in the same folders.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.layout import Layout
from firmario.operators.frames import literal_frame
from firmario.operators.nesting import element_count
from firmario.plans.collection import DocumentCollection
from firmario.plans.consolidation import consolidate_manifest, read_consolidated
from firmario.plans.documents import Labels, build_documents, read_labels
from firmario.plans.published_register import PublishedRegister
from firmario.plans.relational import open_raw_tables
from firmario.plans.transfer import fetch_archives
from firmario.register import REGISTER
from firmario.reporting import log
from firmario.sources import paths
from firmario.sources.files import discover_archives
from firmario.sources.json_lines import write_jsonl
from firmario.sources.tables import write_parquet
from firmario.workspace import scratch_scope

_COUNTS_SCHEMA = "stage STRING, item STRING, n BIGINT"


@dataclass(frozen=True)
class RefreshConfig:
    """Settings for a monthly refresh. ``remote`` is an archive folder or the root URL of a site with monthly folders.

    If ``relational`` is set, a final stage also publishes the indexed SQL tables.
    """

    month: str
    remote: str
    incoming: str
    output: str
    layout: Layout = REGISTER
    labels: Labels = field(default_factory=read_labels)
    relational: bool = False

    @classmethod
    def from_file(cls, path: str) -> RefreshConfig:
        """Load settings from a YAML file. The optional ``layout`` and ``labels`` paths are relative to that file."""
        settings = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
        for name, loader in {"layout": Layout.from_file, "labels": read_labels}.items():
            if name in settings:
                settings[name] = loader(Path(path).parent / settings[name])
        return cls(**{**settings, "month": str(settings["month"])})

    def progress_path(self, name: str) -> str:
        """Return the path of the named checkpoint for this month."""
        return paths.join(self.output, "progress", self.month, name)

    @property
    def archive_folder(self) -> str:
        """This month's incoming folder, kept separate because file names and even sizes can repeat across months."""
        return paths.join(self.incoming, self.month)

    @property
    def tables_folder(self) -> str:
        return paths.join(self.output, "tables")

    @property
    def export_folder(self) -> str:
        return paths.join(self.output, "empresas.jsonl")


def _transfer(spark: SparkSession, config: RefreshConfig) -> dict[str, int]:
    files = fetch_archives(spark, config.remote, config.archive_folder, config.month)
    return {
        "archives": write_parquet(
            files, config.progress_path("transferred_files")
        ).count()
    }


def _consolidate(spark: SparkSession, config: RefreshConfig) -> dict[str, int]:
    transferred = spark.read.parquet(config.progress_path("transferred_files")).select(
        "path"
    )
    manifest = transferred.join(
        discover_archives(spark, config.archive_folder), "path", "left"
    )
    if missing := manifest.filter(F.isnull("location")).first():
        raise FileNotFoundError(
            f"{missing.path} was transferred, but is no longer in {config.archive_folder}"
        )
    audit = consolidate_manifest(
        manifest, config.tables_folder, config.layout, keep_old_tables=False
    )
    counts = [
        F.sum(F.when(F.col("table_name") == name, F.col("n_rows"))).alias(name)
        for name in config.layout.tables
    ]
    return audit.agg(*counts).fillna(0).first().asDict()


def _export(spark: SparkSession, config: RefreshConfig) -> dict[str, int]:
    layout = config.layout
    tables = {
        name: read_consolidated(spark, config.tables_folder, name, layout)
        for name in layout.tables
    }
    write_jsonl(build_documents(tables, config.labels), config.export_folder)
    return {}


def _load(spark: SparkSession, config: RefreshConfig) -> dict[str, int]:
    documents = DocumentCollection.load(
        spark, config.export_folder, paths.join(config.output, "documents")
    ).documents
    element_counts = [
        F.sum(element_count(column)).alias(column)
        for column in ("estabelecimentos", "socios")
    ]
    return (
        documents.agg(F.count("*").alias("empresas"), *element_counts)
        .fillna(0)
        .first()
        .asDict()
    )


def _publish_tables(spark: SparkSession, config: RefreshConfig) -> dict[str, int]:
    raw_tables = open_raw_tables(spark, config.tables_folder, config.layout)
    register = PublishedRegister.load(
        raw_tables, paths.join(config.output, "relational"), config.layout
    )
    return {name: table.count() for name, table in register.tables.items()}


STAGES: dict[str, Callable[[SparkSession, RefreshConfig], dict[str, int]]] = {
    "transfer": _transfer,
    "consolidate": _consolidate,
    "export": _export,
    "documents": _load,
    "relational": _publish_tables,
}


def run_refresh(
    spark: SparkSession, config: RefreshConfig, stop_after: str | None = None
) -> DataFrame:
    """Run the month's pending stages through ``stop_after`` and return the counts recorded by each stage.

    A failed stage raises its error without writing a checkpoint, so the next run resumes from that stage.
    """
    last_stage = stop_after or ("relational" if config.relational else "documents")
    stages = list(STAGES)[: list(STAGES).index(last_stage) + 1]
    checkpoint_paths = [config.progress_path(stage) for stage in stages]
    for stage, checkpoint_path in zip(stages, checkpoint_paths):
        if paths.is_complete(spark, checkpoint_path):
            log.info("Stage %s of %s has already finished", stage, config.month)
            continue
        with scratch_scope(spark):
            counts = STAGES[stage](spark, config)
        rows = [(stage, item, n) for item, n in counts.items()]
        write_parquet(
            literal_frame(spark, rows, _COUNTS_SCHEMA).coalesce(1), checkpoint_path
        )
        log.info("Stage %s of %s finished: %s", stage, config.month, counts)
    return spark.read.schema(_COUNTS_SCHEMA).parquet(*checkpoint_paths)
