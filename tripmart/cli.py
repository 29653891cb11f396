"""Command-line interface with one subcommand per job, for scheduled or manual runs.

A command exits with 1 if a file was rejected, an API pull failed or a data test ended in error.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.frames import create_report_df
from tripmart.jobs import (
    archive,
    bookings,
    conversion,
    database,
    documents,
    ride_api,
    warehouse,
)
from tripmart.jobs import queries as job_queries
from tripmart.jobs.monthly_load import PROFILES, LoadProfile, LoadReport, TripLoader
from tripmart.plans import queries as report_queries
from tripmart.plans.adhoc import run_sql
from tripmart.schemas import SERVICES
from tripmart.session import build_session
from tripmart.sinks.dataset import Dataset
from tripmart.sinks.files import write_files
from tripmart.sinks.jdbc import insert_unseen, write_table
from tripmart.sources.files import detect_file_format, read_csv_or_parquet, read_csv
from tripmart.sources.jdbc import Database
from tripmart.sources.json import read_json_bodies
from tripmart.sources.monthly import list_monthly_files, extract_month_from_path
from tripmart.sources.paged import FetchedPages, make_http_fetcher
from tripmart.sources.parquet import read_raw_trips
from tripmart.streaming import queries as stream_queries
from tripmart.streaming.trips import start_file_ingestion

PASSWORD_ENV_VAR = "TRIPMART_DB_PASSWORD"

NAMED_QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (job_queries, report_queries, stream_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], bool]
Option = tuple[str, dict]

_COMMANDS: dict[Command, Sequence[Option]] = {}


def _register_command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand. It must return True on success, and its docstring is the help text."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = options
        return function

    return register


def _required_option(flag: str, description: str, **kwargs: object) -> Option:
    return _option(flag, description, required=True, **kwargs)


def _option(flag: str, description: str, **kwargs: object) -> Option:
    return flag, {"help": description, **kwargs}


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_DATASET_OPTION = _required_option("--dataset", "folder of the tables")
_TABLE_OPTION = _required_option("--table", "name of the table")
_FILES_OPTION = _required_option("--files", "folder of monthly CSV files")
_SERVICE_OPTION = _required_option("--service", "taxi service", choices=SERVICES)
_PROFILE_OPTION = _option(
    "--profile",
    "how the table types and identifies trips",
    choices=PROFILES,
    default="warehouse",
)
_QUOTED_OPTION = _option(
    "--quoted", "quoted fields may hold commas and line breaks", action="store_true"
)
_ZONES_OPTION = _required_option("--zones", "zone lookup, as CSV or Parquet")
_RAW_OPTION = _option(
    "--raw", "folder of raw Parquet trip tables to use instead of the dataset's"
)
_DATABASE_OPTIONS = (
    _required_option("--url", "JDBC URL"),
    _option("--user", f"database user; the password is taken from ${PASSWORD_ENV_VAR}"),
    _option(
        "--connections", "tasks that use the database at a time", type=int, default=8
    ),
)
_OUTPUT_OPTIONS = (
    _option(
        "--output",
        "folder for the whole result; without it, the first rows are printed",
    ),
    _option("--format", "format of the output", default="parquet"),
)


def _get_load_profile(args: Arguments) -> LoadProfile:
    return replace(PROFILES[args.profile], quoted=args.quoted)


def _create_loader(spark: SparkSession, args: Arguments) -> TripLoader:
    return TripLoader(
        Dataset(spark, args.dataset), SERVICES[args.service], _get_load_profile(args)
    )


def _print_load_report(report: LoadReport, allowed_statuses: Sequence[str]) -> bool:
    for file in report.files:
        print(file.filename, file.status)
    print(report.rows_inserted, "rows inserted")
    return all(file.status in allowed_statuses for file in report.files)


@_register_command(
    _FILES_OPTION,
    _DATASET_OPTION,
    _SERVICE_OPTION,
    _PROFILE_OPTION,
    _QUOTED_OPTION,
    _required_option("--month", "yyyy-MM", type=_month),
)
def load_month(spark: SparkSession, args: Arguments) -> bool:
    """Load one monthly CSV file, inserting only unseen trips."""
    return _print_load_report(
        _create_loader(spark, args).load_month(
            args.files, args.month.year, args.month.month
        ),
        ["loaded"],
    )


@_register_command(
    _FILES_OPTION,
    _DATASET_OPTION,
    _SERVICE_OPTION,
    _PROFILE_OPTION,
    _QUOTED_OPTION,
    _option("--first", "yyyy-MM; by default the earliest file", type=_month),
    _option("--last", "yyyy-MM; by default the latest file", type=_month),
)
def backfill(spark: SparkSession, args: Arguments) -> bool:
    """Load a range of monthly CSV files in one job."""
    return _print_load_report(
        _create_loader(spark, args).backfill(args.files, args.first, args.last),
        ["loaded", "missing"],
    )


@_register_command(
    _FILES_OPTION,
    _DATASET_OPTION,
    _PROFILE_OPTION,
    _QUOTED_OPTION,
    _option("--every", "keep running and look this often: '1 hour'"),
)
def watch(spark: SparkSession, args: Arguments) -> bool:
    """Load the monthly CSV files of all services that have arrived since the last call."""
    dataset = Dataset(spark, args.dataset)
    loaders = [
        TripLoader(dataset, service, _get_load_profile(args))
        for service in SERVICES.values()
    ]
    outcomes = set()

    def on_load(report: LoadReport) -> None:
        outcomes.add(_print_load_report(report, ["loaded"]))

    active_streams = [
        start_file_ingestion(args.files, loader, args.every, on_load)
        for loader in loaders
    ]
    while active_streams:
        active_streams = [
            stream
            for stream in active_streams
            if not stream.awaitTermination(timeout=5)
        ]
    return all(outcomes)


@_register_command(
    _FILES_OPTION,
    _required_option("--target", "folder for the Parquet files"),
    _required_option("--service", "taxi service, also one without a declared layout"),
    _required_option("--year", "year of the files", type=int),
    _option(
        "--months",
        "numbers of the months; by default all",
        type=int,
        nargs="+",
        default=range(1, 13),
    ),
)
def convert(spark: SparkSession, args: Arguments) -> bool:
    """Convert monthly CSV files to Parquet."""
    month_reports = conversion.convert_months(
        spark, args.files, args.target, args.service, args.year, args.months
    )
    create_report_df(spark, month_reports, conversion.MONTH_REPORT_SCHEMA).show()
    return all(report.status != "unreadable" for report in month_reports)


@_register_command(
    _required_option("--archive", "Parquet archive of trips"),
    _required_option("--target", "folder for the CSV files"),
)
def export(spark: SparkSession, args: Arguments) -> bool:
    """Export archived trips as CSV per service and pickup month."""
    export_result = conversion.export_months(
        spark.read.parquet(args.archive), args.target
    )
    export_result.files.orderBy("file_name").show(1000, truncate=False)
    return True


@_register_command(
    _required_option("--archive", "Parquet archive of trips"),
    _DATASET_OPTION,
    _required_option("--years", "archive years", type=int, nargs="+"),
)
def import_archive(spark: SparkSession, args: Arguments) -> bool:
    """Replace the raw trip tables with years of the archive."""
    for service in SERVICES.values():
        archive.import_archive(
            spark.read.parquet(args.archive),
            Dataset(spark, args.dataset),
            service,
            args.years,
        )
    return True


def _create_warehouse(spark: SparkSession, args: Arguments) -> warehouse.Warehouse:
    dataset = Dataset(spark, args.dataset)
    raw_trips = (
        read_raw_trips(spark, args.raw)
        if args.raw
        else {s: dataset.read(s.table) for s in SERVICES.values()}
    )
    return warehouse.Warehouse(
        dataset, raw_trips, warehouse.read_zone_lookup(spark, args.zones)
    )


def _print_build_report(spark: SparkSession, report: warehouse.BuildReport) -> bool:
    create_report_df(spark, report.models, warehouse.MODEL_REPORT_SCHEMA).show()
    return not report.failed


@_register_command(
    _DATASET_OPTION,
    _ZONES_OPTION,
    _RAW_OPTION,
    _option(
        "--select",
        "models; by default all",
        choices=warehouse.MODELS,
        nargs="+",
        default=warehouse.MODELS,
    ),
    _option(
        "--test-run", "stage only a hundred trips of each service", action="store_true"
    ),
)
def build(spark: SparkSession, args: Arguments) -> bool:
    """Build and test the warehouse models."""
    return _print_build_report(
        spark, _create_warehouse(spark, args).build(args.select, args.test_run)
    )


@_register_command(_FILES_OPTION, _DATASET_OPTION, _ZONES_OPTION)
def build_from_files(spark: SparkSession, args: Arguments) -> bool:
    """Load all monthly CSV files, then build and test all models."""
    zones_df = warehouse.read_zone_lookup(spark, args.zones)
    load_reports, build_report = warehouse.build_from_files(
        args.files, zones_df, Dataset(spark, args.dataset)
    )
    return all(
        [
            *(
                _print_load_report(report, ["loaded", "missing"])
                for report in load_reports
            ),
            _print_build_report(spark, build_report),
        ]
    )


@_register_command(
    _DATASET_OPTION,
    _ZONES_OPTION,
    _RAW_OPTION,
    _required_option("--since", "yyyy-MM of the first new file", type=_month),
    *_OUTPUT_OPTIONS,
)
def refresh(spark: SparkSession, args: Arguments) -> bool:
    """Restate the months of the fact and the mart that new files touch, and show what changed."""
    trip_warehouse = _create_warehouse(spark, args)
    is_new = extract_month_from_path("filename") >= F.lit(args.since)
    try:
        return _output_result(
            trip_warehouse.refresh(
                {
                    service: trips_df.filter(is_new)
                    for service, trips_df in trip_warehouse.raw.items()
                }
            ),
            args,
        )
    except warehouse.DataTestError as error:
        print("nothing was refreshed, because of these data tests:", error)
        return False


def _create_database_client(spark: SparkSession, args: Arguments) -> Database:
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(
        spark,
        args.url,
        {name: value for name, value in credentials.items() if value},
        args.connections,
    )


@_register_command(_FILES_OPTION, _SERVICE_OPTION, *_DATABASE_OPTIONS, _TABLE_OPTION)
def months_to_database(spark: SparkSession, args: Arguments) -> bool:
    """Replace a database table with a service's monthly CSV files, numbering the rows of each."""
    files = list(list_monthly_files(spark, args.files, args.service).values())
    if not files:
        raise FileNotFoundError(f"{args.files} has no {args.service} files")
    loaded_files = database.load_csv_files(
        files, SERVICES[args.service], _create_database_client(spark, args), args.table
    )
    print(len(loaded_files), "of", len(files), "files loaded")
    return loaded_files == files


@_register_command(
    _FILES_OPTION,
    _SERVICE_OPTION,
    *_DATABASE_OPTIONS,
    _required_option("--month", "yyyy-MM", type=_month),
)
def merge_month_to_database(spark: SparkSession, args: Arguments) -> bool:
    """Merge one monthly CSV file, with or without quotes, into the service's table in a database."""
    service = SERVICES[args.service]
    month = args.month
    report = database.merge_month(
        args.files,
        service,
        month.year,
        month.month,
        _create_database_client(spark, args),
    )
    return _print_load_report(report, ["loaded"])


@_register_command(
    _required_option("--source", "CSV or Parquet file"),
    *_DATABASE_OPTIONS,
    _TABLE_OPTION,
    _option(
        "--disposition",
        "what becomes of the table's rows",
        choices=["replace", "append"],
        default="append",
    ),
    _option("--timestamps", "CSV columns that must hold times", nargs="+", default=()),
)
def file_to_database(spark: SparkSession, args: Arguments) -> bool:
    """Load any CSV or Parquet file into a database table."""
    is_csv = detect_file_format(args.source) == "csv"
    df = (
        read_csv(spark, args.source, args.timestamps)
        if is_csv
        else read_csv_or_parquet(spark, args.source)
    )
    print(
        write_table(
            df, _create_database_client(spark, args), args.table, args.disposition
        ),
        "rows written",
    )
    return True


@_register_command(
    _DATASET_OPTION,
    *_DATABASE_OPTIONS,
    _TABLE_OPTION,
    _option(
        "--key",
        "insert only rows whose value in this column is new, instead of replacing the table",
    ),
    _option("--where", "SQL condition for the rows to send", default="true"),
)
def table_to_database(spark: SparkSession, args: Arguments) -> bool:
    """Copy or merge a table of a dataset into the database table of the same name."""
    df = Dataset(spark, args.dataset).read(args.table).filter(args.where)
    target_db = _create_database_client(spark, args)
    if args.key:
        print(insert_unseen(df, target_db, args.table, args.key), "rows inserted")
    else:
        print(write_table(df, target_db, args.table, "replace"), "rows written")
    return True


@_register_command(
    _required_option("--source", "JSON file, folder or pattern"),
    _DATASET_OPTION,
    _TABLE_OPTION,
    _option("--lines", "each line is a document, not each file", action="store_true"),
    _option(
        "--disposition",
        "what becomes of stored rows",
        choices=["replace", "append", "merge"],
        default="append",
    ),
    _option(
        "--key",
        "flat columns that identify a document, for a merge",
        nargs="+",
        default=(),
    ),
    _option(
        "--version",
        "flat columns that make a document the latest of its key",
        nargs="+",
        default=(),
    ),
    _option("--load-id", "a name for this load, so that repeating it does nothing"),
)
def ingest_json(spark: SparkSession, args: Arguments) -> bool:
    """Load JSON documents of any shape into linked tables."""
    tables = documents.DocumentTables(
        Dataset(spark, args.dataset), args.table, key=args.key, version=args.version
    )
    report = tables.ingest_json(
        read_json_bodies(spark, args.source, args.lines), args.disposition, args.load_id
    )
    for table, row_count in report.row_counts.items():
        print(table, row_count)
    return True


@_register_command(
    _required_option(
        "--feeds",
        "URL of each feed, with {page} for the page number; keep their order",
        nargs="+",
    ),
    _DATASET_OPTION,
    _TABLE_OPTION,
    _required_option(
        "--run",
        "number of this run; one that was loaded before is not loaded again",
        type=int,
    ),
    _option(
        "--disposition",
        "load mode",
        choices=["replace", "append", "incremental", "nested"],
        default="replace",
    ),
    _option(
        "--cursor",
        "time field for incremental loads; a path for nested ones",
        default=ride_api.CURSOR_FIELD,
    ),
    _option(
        "--key",
        "path of the field that identifies a nested record",
        default="record_hash",
    ),
    _option(
        "--initial",
        "where the cursor starts",
        type=_utc_time,
        default=ride_api.INITIAL_WATERMARK,
    ),
    _option("--first-page", "number of the first page", type=int, default=1),
    _option("--connections", "requests under way at a time", type=int, default=8),
)
def ingest_api(spark: SparkSession, args: Arguments) -> bool:
    """Load flat rides, or nested records of any shape behind a cursor, from a paged API."""
    urls = dict(enumerate(args.feeds, start=1))
    dataset = Dataset(spark, args.dataset)
    feeds_df = create_report_df(
        spark, [(feed_id,) for feed_id in urls], "feed_id bigint"
    )
    source = FetchedPages(feeds_df, args.run, make_http_fetcher(urls), args.connections)
    if args.disposition == "nested":
        load_args = args.cursor, args.initial, args.key, args.first_page
        pulls_df = bookings.load_new_records(source, dataset, args.table, *load_args)
    elif args.disposition == "incremental":
        pulls_df = ride_api.load_new_rides(
            source, dataset, args.table, args.cursor, args.initial, args.first_page
        )
    else:
        pulls_df = ride_api.load_rides(
            source, dataset, args.table, args.disposition, True, args.first_page
        )
    pulls_df.show(len(urls))
    return pulls_df.filter("status = 'failed'").isEmpty()


@_register_command(
    _DATASET_OPTION,
    _option("text", "Spark SQL over the dataset's tables"),
    *_OUTPUT_OPTIONS,
)
def sql(spark: SparkSession, args: Arguments) -> bool:
    """Run SQL over the loaded tables."""
    dataset = Dataset(spark, args.dataset)
    referenced_tables = [
        table for table in dataset.tables() if table.lower() in args.text.lower()
    ]
    return _output_result(
        run_sql(
            spark,
            args.text,
            {table: dataset.read(table) for table in referenced_tables},
        ),
        args,
    )


@_register_command(
    _option(
        "name",
        f"one of: {', '.join(sorted(NAMED_QUERIES))}",
        choices=NAMED_QUERIES,
        metavar="name",
    ),
    _required_option("--tables", "folder of raw Parquet tables"),
    *_OUTPUT_OPTIONS,
)
def query(spark: SparkSession, args: Arguments) -> bool:
    """Run a named report or job on a folder of raw tables."""
    return _output_result(NAMED_QUERIES[args.name](spark, args.tables), args)


@_register_command(_DATASET_OPTION, *_OUTPUT_OPTIONS)
def loads(spark: SparkSession, args: Arguments) -> bool:
    """List the finished loads of a dataset, latest first."""
    return _output_result(
        Dataset(spark, args.dataset).loads().orderBy(F.desc("written_at")), args
    )


@_register_command(_DATASET_OPTION, _TABLE_OPTION)
def compact(spark: SparkSession, args: Arguments) -> bool:
    """Rewrite a table that many loads have written into few files."""
    Dataset(spark, args.dataset).compact(args.table)
    return True


@_register_command(_DATASET_OPTION, _TABLE_OPTION)
def folders(spark: SparkSession, args: Arguments) -> bool:
    """List the Parquet folders that hold exactly the rows of a table, for other tools to read."""
    for folder in Dataset(spark, args.dataset).folders(args.table):
        print(folder)
    return True


@_register_command(_DATASET_OPTION)
def unused_folders(spark: SparkSession, args: Arguments) -> bool:
    """List the folders of a dataset that no table needs any more."""
    for folder in Dataset(spark, args.dataset).unused_folders():
        print(folder)
    return True


def _output_result(df: DataFrame, args: Arguments) -> bool:
    if args.output:
        write_files(df, args.output, args.format)
    else:
        df.show(50, truncate=False)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmart", description="Load, model and analyse taxi trip records."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or else local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function, options in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=function)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tripmart {args.command.__name__}", args.master
    )
    return 0 if args.command(spark, args) else 1
