"""Command-line interface with one subcommand per schedulable job.

The exit code is 0 on success and 3 if the job finished but needs attention: dead letters,
rejected records, unreadable sheets, or failed or incomplete tables.
"""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from estiva.discovery import discover_queries
from estiva.functions.encodings import UTF_8
from estiva.operators.batches import DEFAULT_BATCH_SIZE
from estiva.operators.loading import DEAD_LETTER
from estiva.operators.per_table import FAILED
from estiva.plans.migration import conform, exporting, manifest, statements
from estiva.plans.migration.import_rules import DEFAULT_RULES, ImportRules
from estiva.plans.sales import folder, stacking, workbooks
from estiva.plans.uploads import csv_load, fields
from estiva.plans.web import harvest
from estiva.plans.workbooks.conversion import convert_workbooks
from estiva.plans.workbooks.typed_sheets import read_first_sheets
from estiva.session import build_session
from estiva.sinks.database import DatabaseTarget
from estiva.sinks.store import Store, publish
from estiva.sinks.targets import LakeTarget, Target
from estiva.sources.catalog import list_schema
from estiva.sources.drives import FileSystemDrive
from estiva.sources.files import stream_folder
from estiva.sources.http import LiveClient
from estiva.sources.tables import read_table
from estiva.streaming.sales import SalesFolderTotals
from estiva.streaming.uploads import UploadLoader

EXIT_NEEDS_ATTENTION = 3

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return its exit code."""
    options = _parser().parse_args(argv)
    if options.run is None:
        for name, query in discover_queries().items():
            print(f"{name:28}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("estiva").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"estiva {options.command}"
    )
    return options.run(spark, options) or 0


def _publish_sales_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the three sales reports for a folder of CSV files."""
    drive = FileSystemDrive(spark, options.encoding)
    folder.publish_folder_reports(drive, options.input, options.output).show(
        truncate=False
    )
    _report_rejected_rows(spark, options.output, "overlong")


def _union_sales_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Union a folder's sales files into one typed table."""
    folder.union_sales_files(
        FileSystemDrive(spark, options.encoding), options.input, options.output
    )
    _report_rejected_rows(spark, options.output, "overlong")


def _union_csv_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Union CSV files into one typed table with the columns from all files."""
    drive = FileSystemDrive(spark, options.encoding)
    stacking.union_all_columns(
        drive, options.input, options.output, options.name_contains
    )
    _report_rejected_rows(spark, options.output, "overlong")


def _read_sheets(spark: SparkSession, options: argparse.Namespace) -> int:
    """Read the first sheet of each workbook, inferring its schema."""
    read_first_sheets(FileSystemDrive(spark), options.input, options.output)
    return _report_rejected_rows(spark, options.output, "unreadable")


def _combine_sales_workbooks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Union the first sheets of a folder's sales workbooks and compute totals across all sheets."""
    drive = FileSystemDrive(spark)
    workbooks.publish_first_sheets(
        drive, options.input, f"{options.output}/first_sheets"
    )
    workbooks.publish_totals(drive, options.input, f"{options.output}/all_sheets")


def _watch_sales(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update totals by store and product as sales files arrive in a folder."""
    files = stream_folder(spark, options.input, f"*{folder.SALES_WORD}*")
    job = SalesFolderTotals(spark, options.output, options.encoding)
    job.start(files, options.interval).awaitTermination()


def _load_csv_files(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load CSV files into a table in batches, retrying once before dead-lettering failures."""
    drive = FileSystemDrive(spark, options.encoding)
    target = _target(spark, options)
    results_df = csv_load.load_files(
        drive, options.input, target, options.output, options.fields, options.batch_size
    )
    for path in Store(spark, options.output).paths("dead_letters"):
        print(f"dead letters: {path}")
    exit_code = _report_status_counts(results_df, "outcome", bad=[DEAD_LETTER])
    return _report_rejected_rows(spark, options.output, "overlong") or exit_code


def _watch_uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Watch a folder and load each new CSV file once."""
    load_args = options.fields, options.batch_size, options.encoding
    job = UploadLoader(spark, options.output, _target(spark, options), *load_args)
    job.start(stream_folder(spark, options.input), options.interval).awaitTermination()


def _convert_workbooks(spark: SparkSession, options: argparse.Namespace) -> int:
    """Convert every sheet of a folder of workbooks to a CSV file."""
    sheets = convert_workbooks(FileSystemDrive(spark), options.input, options.output)
    print("files:", *Store(spark, options.output).paths("csv"))
    return _report_status_counts(sheets, "outcome", bad=["bad_sheet", "bad_workbook"])


def _build_import_manifest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a manifest with one import task per table from a folder of metadata workbooks."""
    drive = FileSystemDrive(spark)
    manifest.publish_manifest(
        drive, options.input, options.output, _build_import_rules(options)
    )


def _import_tables(spark: SparkSession, options: argparse.Namespace) -> int:
    """Conform every raw table in a schema to its definition in the source_columns table."""
    columns = read_table(spark, options.data, "source_columns")
    tasks = conform.import_tables(
        columns, options.schema, options.output, _build_import_rules(options)
    )
    return _report_status_counts(tasks, "status", bad=[FAILED])


def _write_export_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the SELECT, CREATE and DROP statements for every table in a schema."""
    statements.publish_export_report(list_schema(spark, options.schema), options.output)


def _export_tables(spark: SparkSession, options: argparse.Namespace) -> int:
    """Drop, recreate and load the target table for every table in a schema."""
    namespace = options.target.split(".")
    if options.connect:
        DatabaseTarget(options.connect, options.target, []).create_ledger()
        dialect = statements.Dialect(namespace)
        destination = exporting.DatabaseDestination(
            options.connect, dialect, options.connections
        )
    else:
        destination = exporting.CatalogDestination(spark, namespace)
    tasks = exporting.export_schema(spark, options.schema, destination, options.output)
    return _report_status_counts(tasks, "status", bad=[FAILED, exporting.INCOMPLETE])


def _fetch_api_responses(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch quotes, lyrics and weather from the live APIs into the response log."""
    requests = harvest.build_harvest_requests(
        read_table(spark, options.data, "song_requests"),
        read_table(spark, options.data, "sales_history"),
        harvest.ServiceConfig(
            options.quotes_url, options.lyrics_url, options.weather_url
        ),
    )
    client = LiveClient(options.timeout, options.connections, options.pause)
    harvest.harvest(requests, client, options.output, options.name, options.portions)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a data folder and preview or publish the result."""
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        publish(options.output, options.name, result)
    else:
        result.show(truncate=60)


def _show_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first rows of a table in an output folder."""
    Store(spark, options.output).read(options.table).show(truncate=60)


def _target(spark: SparkSession, options: argparse.Namespace) -> Target:
    column_types = fields.target_types(options.fields)
    if not options.connect:
        return LakeTarget(spark, options.target, column_types)
    target = DatabaseTarget(
        options.connect,
        options.target,
        list(column_types),
        max_connections=options.connections,
    )
    target.create_ledger()
    return target


def _build_import_rules(options: argparse.Namespace) -> ImportRules:
    return ImportRules(source_tag=options.source_tag, sync_column=options.sync_column)


def _report_status_counts(df: DataFrame, status_column: str, bad: Sequence[str]) -> int:
    counts = dict(df.groupBy(status_column).count().collect())
    for status, count in sorted(counts.items()):
        print(f"{status}: {count}")
    return EXIT_NEEDS_ATTENTION if counts.keys() & bad else 0


def _report_rejected_rows(spark: SparkSession, output_dir: str, table: str) -> int:
    if n_rows := Store(spark, output_dir).read(table).count():
        print(f"set aside in {table}: {n_rows}")
    return EXIT_NEEDS_ATTENTION if n_rows else 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="estiva", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    help_texts = {
        "input": "the folder that holds the files or, unless it is watched, the files themselves",
        "output": "the folder for the results and the job's progress",
        "data": "the folder that holds the lake tables as <name>.parquet",
        "schema": "the name of a schema in the session's catalog",
        "target": "where the rows go: in the lake, or with --connect in that database",
        "table": "the name of the table",
    }

    def add_command(
        name: str, handler: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            kwargs = (
                {"nargs": "+"} if positional == "input" and "watch" not in name else {}
            )
            subparser.add_argument(positional, help=help_texts[positional], **kwargs)
        if "target" in positionals:
            subparser.add_argument(
                "--connect",
                type=pkgutil.resolve_name,
                metavar="MODULE:FUNCTION",
                help="a function that opens a DB-API connection",
            )
            subparser.add_argument(
                "--connections", type=int, default=DatabaseTarget.max_connections
            )
        if handler in (
            _publish_sales_reports,
            _union_sales_files,
            _union_csv_files,
            _watch_sales,
            _load_csv_files,
            _watch_uploads,
        ):
            subparser.add_argument(
                "--encoding", default=UTF_8, help="utf-8, latin-1 or cp1252"
            )
        if name.startswith("watch"):
            subparser.add_argument(
                "--interval", help="such as '1 minute'; else stop when caught up"
            )
        return subparser

    add_command("sales-report", _publish_sales_reports, "input", "output")
    add_command("stack-sales", _union_sales_files, "input", "output")
    add_command("stack-files", _union_csv_files, "input", "output").add_argument(
        "--name-contains", default=""
    )
    add_command("read-sheets", _read_sheets, "input", "output")
    add_command("workbook-sales", _combine_sales_workbooks, "input", "output")
    add_command("watch-sales", _watch_sales, "input", "output")
    for name, handler in (("load", _load_csv_files), ("watch-uploads", _watch_uploads)):
        load_parser = add_command(name, handler, "input", "target", "output")
        load_parser.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
        load_parser.add_argument(
            "--typed",
            dest="fields",
            action="store_const",
            const=fields.TYPED_LOAD,
            default=fields.TEXT_LOAD,
            help="load month-first timestamps and numbers instead of day-first dates and text",
        )
    add_command("convert-workbooks", _convert_workbooks, "input", "output")
    for import_parser in (
        add_command("import-manifest", _build_import_manifest, "input", "output"),
        add_command("import-tables", _import_tables, "data", "schema", "output"),
    ):
        import_parser.add_argument("--source-tag", default=DEFAULT_RULES.source_tag)
        import_parser.add_argument("--sync-column", default=DEFAULT_RULES.sync_column)
    add_command("export-report", _write_export_report, "schema", "output")
    add_command("export-tables", _export_tables, "schema", "target", "output")

    harvest_parser = add_command("harvest", _fetch_api_responses, "data", "output")
    harvest_parser.add_argument(
        "name", help="names this harvest; the same name resumes it"
    )
    for service in ("quotes", "lyrics", "weather"):
        harvest_parser.add_argument(f"--{service}-url", required=True)
    harvest_parser.add_argument("--timeout", type=float, default=LiveClient.timeout)
    harvest_parser.add_argument(
        "--connections", type=int, default=LiveClient.max_connections
    )
    harvest_parser.add_argument("--pause", type=float, default=LiveClient.pause)
    harvest_parser.add_argument(
        "--portions", type=int, default=harvest.DEFAULT_NUM_CHUNKS
    )

    query_parser = add_command("query", _run_query, "data")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'estiva list'"
    )
    query_parser.add_argument("--output", help=help_texts["output"])
    add_command("show", _show_table, "output", "table")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser
