"""Command-line interface: run ``python -m firmario`` or pass this package's ``__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmario import models, plans
from firmario.layout import Layout
from firmario.operators.profiling import profile_tables
from firmario.plans.collection import DocumentCollection
from firmario.plans.consolidation import ResumableConsolidation, consolidate
from firmario.plans.monthly_refresh import STAGES, RefreshConfig, run_refresh
from firmario.plans.transfer import fetch_archives
from firmario.register import REGISTER, read_table
from firmario.session import build_session
from firmario.streaming.archives import ShardIngest
from firmario.streaming.base import read_table_stream, watch_archives
from firmario.streaming.deliveries import (
    DeactivationAlerts,
    LatestEstablishments,
    SavedSearchMatches,
)
from firmario.streaming.id_checks import HourlyIdCheckCounts

STREAMS = (
    "shards",
    "latest-establishments",
    "deactivation-alerts",
    "watched-names",
    "id-checks",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs listed in ``JOBS`` across the ``plans`` and ``models`` modules, keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, models)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def _parse_job_arguments(
    job: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments, inferring types from the job's defaults."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    parsers = {
        int: int,
        float: float,
        date: date.fromisoformat,
        tuple: lambda value: tuple(value.split(",")),
    }
    arguments = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no setting {name!r}; it has {list(parameters)}"
            )
        arguments[name] = parsers.get(type(parameters[name].default), str)(value)
    return arguments


def _load_layout(args: argparse.Namespace) -> Layout:
    return Layout.from_file(args.layout) if args.layout else REGISTER


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_refresh(spark, RefreshConfig.from_file(args.config), args.stop_after)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return fetch_archives(spark, args.remote, args.incoming)


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.resume is None:
        return consolidate(spark, args.incoming, args.output, _load_layout(args))
    consolidation = ResumableConsolidation(
        spark, args.output, args.resume, _load_layout(args)
    )
    consolidation.run(args.incoming)
    return consolidation.shards()


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return profile_tables(spark, args.folder)


def _load_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return DocumentCollection.load(spark, args.export, args.output).documents


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    result_df = job(spark, args.data_dir, **_parse_job_arguments(job, args.set))
    if args.save is None:
        return result_df
    result_df.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    def read_static_table(name: str) -> DataFrame:
        if args.data_dir is None:
            raise SystemExit(f"{args.job} needs --data-dir")
        return read_table(spark, args.data_dir, name)

    table_name = "estabelecimentos_monthly"
    match args.job:
        case "shards":
            job = ShardIngest(spark, args.output, args.table)
            table_name = None
        case "id-checks":
            job = HourlyIdCheckCounts(
                spark, args.output, read_static_table("estabelecimentos")
            )
            table_name = "match_requests"
        case "watched-names":
            job = SavedSearchMatches(
                spark, args.output, read_static_table("saved_searches")
            )
        case "deactivation-alerts":
            job = DeactivationAlerts(spark, args.output)
        case _:
            job = LatestEstablishments(spark, args.output)
    stream = (
        read_table_stream(spark, args.landing, table_name)
        if table_name
        else watch_archives(spark, args.landing)
    )
    job.start(stream, args.every).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firmario", description="Work with a national company register on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable | None, summary: str, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    refresh_cmd = add_command(
        "refresh",
        _refresh,
        "run or resume a month: fetch, consolidate, build documents",
        "config",
    )
    refresh_cmd.add_argument("--stop-after", choices=list(STAGES))
    add_command(
        "fetch",
        _fetch,
        "copy new and changed archives from a folder or a site",
        "remote",
        "incoming",
    )
    consolidate_cmd = add_command(
        "consolidate",
        _consolidate,
        "turn zipped CSV shards into tables",
        "incoming",
        "output",
    )
    consolidate_cmd.add_argument(
        "--layout", help="YAML file with tables, dialect and output format"
    )
    consolidate_cmd.add_argument(
        "--resume",
        metavar="TABLE",
        help="consolidate one table, reading only new and changed shards",
    )
    add_command(
        "profile", _profile, "describe the Parquet tables of a folder", "folder"
    )
    add_command(
        "load-documents",
        _load_documents,
        "publish an indexed collection from JSON Lines",
        "export",
        "output",
    )
    add_command("jobs", None, "list the batch jobs")

    run_cmd = add_command("run", _run, "run a batch job on a folder of tables")
    run_cmd.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job",
    )
    run_cmd.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new folder as Parquet",
    )

    stream_cmd = add_command(
        "stream",
        _stream,
        "keep a table up to date from the files that land in a folder",
    )
    stream_cmd.add_argument("job", choices=STREAMS)
    stream_cmd.add_argument("landing")
    stream_cmd.add_argument("output")
    stream_cmd.add_argument(
        "--table", default="socios", help="the table whose shards are ingested"
    )
    stream_cmd.add_argument(
        "--data-dir", help="the folder with the saved searches or the establishments"
    )
    stream_cmd.add_argument(
        "--every", metavar="INTERVAL", help="keep running, for example '5 minutes'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmario").setLevel(logging.INFO)
    args.action(build_session(), args).show(truncate=60)
