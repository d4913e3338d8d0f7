"""The command line: one command per job, and `query` for everything that reads a data folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from filmloom.cleaning import jobs, merging
from filmloom.cleaning.rules import MIN_NON_NULL_COLUMNS
from filmloom.ingest.extraction import extract
from filmloom.ingest.live import HttpTransport, LiveService
from filmloom.ingest.policy import RetryPolicy
from filmloom.ingest.services import FilmService, RecordedService, ResumedService
from filmloom.location import require_input
from filmloom.plans import migration, runs
from filmloom.plans.analysis import ReportSettings, write_chart_tables
from filmloom.session import session_builder
from filmloom.sources.tables import nan_to_null, create_fetch_requests, write_table

Query = Callable[..., DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_PACKAGES = (
    "plans",
    "ingest",
    "sources",
    "cleaning",
    "quality",
    "reports",
    "search",
    "network",
    "models",
    "streaming",
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _parser().parse_args(arguments)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("filmloom").setLevel(logging.INFO)
    options.command(session_builder().getOrCreate(), options).show(
        options.show, truncate=60
    )


def discover_queries() -> dict[str, Query]:
    """The public functions of every package's `queries` module. Each takes a session and a data folder."""
    modules = [import_module(f"filmloom.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch films by id, clean them, and write all reports and chart tables."""
    requests = (
        _read(spark, options.requests)
        if options.requests
        else create_fetch_requests(spark, options.film_ids)
    )
    source = (requests, _build_service(spark, options), options.output)
    policy = _build_settings(RetryPolicy, options)
    if options.stop_after == "extract":
        return extract(*source, policy, options.keep_new_fields)
    if options.stop_after == "clean":
        _, catalog = runs.fetch_and_clean(
            *source, policy, options.min_filled, options.keep_new_fields
        )
        return catalog
    return runs.full_run(
        *source,
        _build_settings(ReportSettings, options),
        policy,
        options.min_filled,
        options.keep_new_fields,
    )


def _clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean a Parquet table of raw films into the catalogue."""
    return jobs.clean_and_save(
        _read(spark, options.input),
        options.output,
        options.min_filled,
        [options.order_column],
    )


def _reclean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean a folder of saved raw CSV files into the catalogue."""
    folders = (options.input, options.output)
    return jobs.reclean(
        spark, *folders, options.min_filled, options.order_column, dict(options.alias)
    )


def _upsert(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean a Parquet table of raw films and merge it into the catalogue kept in the output folder."""
    first_fill = _read(spark, options.first_fill) if options.first_fill else None
    return merging.upsert(
        _read(spark, options.input), options.output, first_fill, options.min_filled
    )


def _analyze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write all reports and chart tables from a folder of saved catalogue CSV files."""
    settings = _build_settings(ReportSettings, options)
    return runs.analyze_saved(
        spark, options.input, options.output, settings, dict(options.alias)
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Move folders of raw and catalogue CSV files into Parquet tables, and account for every cell."""
    aliases = migration.LEGACY_COLUMN_ALIASES | dict(options.alias)
    account = migration.migrate_archives(
        spark, options.raw, options.catalog, options.output, aliases
    )
    return write_table(account, options.output, "reconciliation")


def _charts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the five chart tables from a Parquet catalogue."""
    return write_chart_tables(_read(spark, options.input), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query over a data folder."""
    query = discover_queries()[options.name]
    writes_files = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, options.data_dir, options.output)
        if writes_files
        else query(spark, options.data_dir)
    )
    return (
        write_table(result, options.output, options.name) if options.output else result
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="filmloom", description=import_module("filmloom").__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add(command: Command, *paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.strip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        for path in paths:
            added.add_argument(path, type=_folder)
        added.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        return added

    run = add(_run, "output")
    clean, reclean, upsert, analyze, _ = (
        add(command, "input", "output")
        for command in (_clean, _reclean, _upsert, _analyze, _charts)
    )
    _add_fetch_options(run)
    for loads in (reclean, analyze, add(_migrate, "raw", "catalog", "output")):
        loads.add_argument(
            "--alias",
            nargs=2,
            action="append",
            default=[],
            metavar=("THEIRS", "OURS"),
            help="a column's two names",
        )
    for cleans in (run, clean, reclean, upsert):
        cleans.add_argument(
            "--min-filled",
            type=int,
            default=MIN_NON_NULL_COLUMNS,
            help="values that a film must have",
        )
    for reports in (run, analyze):
        _add_settings_arguments(reports, ReportSettings)
    clean.add_argument(
        "--order-column", default="row_id", help="the column that holds the input order"
    )
    reclean.add_argument(
        "--order-column", help="a column that holds the input order, such as request_id"
    )
    upsert.add_argument(
        "--first-fill",
        metavar="PARQUET",
        help="the catalogue to start from, if none is kept yet",
    )

    query = add(_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see `filmloom list`"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        type=_folder,
        help="where the result, as Parquet, and any other files go",
    )
    return parser


def _add_fetch_options(run: argparse.ArgumentParser) -> None:
    ids = run.add_mutually_exclusive_group(required=True)
    ids.add_argument(
        "--requests", metavar="PARQUET", help="a table of request_id and film_id"
    )
    ids.add_argument("--film-ids", type=int, nargs="+", metavar="ID")
    answers = run.add_mutually_exclusive_group(required=True)
    answers.add_argument("--service-url", help="the base address of the film service")
    answers.add_argument(
        "--recorded-calls", metavar="PARQUET", help="a call log to answer from instead"
    )
    run.add_argument(
        "--resume-from",
        metavar="PARQUET",
        help="the call log of a run that stopped in another folder",
    )
    run.add_argument(
        "--credential-variable",
        default="FILM_SERVICE_KEY",
        help="where executors find the service's key",
    )
    run.add_argument(
        "--calls-per-second", type=float, default=LiveService.calls_per_second
    )
    run.add_argument("--fetch-tasks", type=int, default=LiveService.tasks)
    run.add_argument(
        "--keep-new-fields",
        action="store_true",
        help="give undeclared fields of the details a column",
    )
    run.add_argument("--stop-after", choices=["extract", "clean"])
    _add_settings_arguments(run, RetryPolicy)


def _add_settings_arguments(parser: argparse.ArgumentParser, settings: type) -> None:
    for field in fields(settings):
        flag = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            flag, type=field.type, default=field.default, help="default: %(default)s"
        )


def _build_settings[Settings](
    settings: type[Settings], options: argparse.Namespace
) -> Settings:
    return settings(
        **{field.name: getattr(options, field.name) for field in fields(settings)}
    )


def _build_service(spark: SparkSession, options: argparse.Namespace) -> FilmService:
    if options.recorded_calls:
        service = RecordedService(_read(spark, options.recorded_calls))
    else:
        transport = HttpTransport(options.service_url, options.credential_variable)
        service = LiveService(
            transport,
            f"{options.output}/calls",
            options.calls_per_second,
            tasks=options.fetch_tasks,
        )
    return (
        ResumedService(_read(spark, options.resume_from), service)
        if options.resume_from
        else service
    )


def _folder(path: str) -> str:
    return path.rstrip("/") or path


def _read(spark: SparkSession, path: str) -> DataFrame:
    require_input(spark, path)
    return nan_to_null(spark.read.parquet(path))
