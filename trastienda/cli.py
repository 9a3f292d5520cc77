"""Back-office data jobs for an online shop. Locations are paths or URIs on any storage that Spark can reach."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trastienda.catalog import all_queries
from trastienda.operators.selection import stage_counts
from trastienda.plans.extraction.download import Download, response_log
from trastienda.plans.extraction.stage import extract
from trastienda.plans.loading.changes import merge
from trastienda.plans.loading.export import control_totals, export
from trastienda.plans.loading.load import (
    LoadStopped,
    audit,
    load,
    load_strictly,
    reload_quarantine,
)
from trastienda.plans.loading.warehouse import Warehouse
from trastienda.plans.reports.saved import (
    MaterializedCustomerSummary,
    MaterializedMonthlyOrders,
)
from trastienda.plans.reports.views import VIEWS, register_view, register_views
from trastienda.plans.runs.shop import bootstrap, refresh
from trastienda.runtime import build_session
from trastienda.schema import LINES, ORDERS, TABLES_BY_NAME, USERS
from trastienda.sources.database import Database
from trastienda.sources.dataset import (
    CALLS_SCHEMA,
    RESPONSES_SCHEMA,
    Dataset,
    batch_schema,
)
from trastienda.sources.remote import HttpSource
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Table, WriteConflict
from trastienda.streaming.calls import CallEpisodes, ProfileEnrichment
from trastienda.streaming.orders import OrderLoading, UnmatchedLines
from trastienda.streaming.reports import CategorySales, MonthlyOrderStatus
from trastienda.streaming.responses import FetchHealth, LineIngestion

_LOCATION_HELP = {
    "log": "API responses: the folder that 'download' fills, or plain Parquet",
    "staging": "the staged CSV tables",
    "warehouse": "the warehouse folder",
    "data": "a dataset: a folder with one <table>.parquet per table, or a warehouse folder",
}

# Job name -> (job class, input schemas, whether the job requires the warehouse).
_STREAMING_JOBS = {
    "ingest-lines": (LineIngestion, [RESPONSES_SCHEMA], False),
    "fetch-health": (FetchHealth, [RESPONSES_SCHEMA], False),
    "enrich-users": (ProfileEnrichment, [CALLS_SCHEMA], True),
    "call-episodes": (CallEpisodes, [CALLS_SCHEMA], False),
    "load-orders": (OrderLoading, [batch_schema(ORDERS)], True),
    "monthly-status": (MonthlyOrderStatus, [batch_schema(ORDERS)], False),
    "category-sales": (
        CategorySales,
        [batch_schema(ORDERS), batch_schema(LINES)],
        True,
    ),
    "unmatched-lines": (
        UnmatchedLines,
        [batch_schema(ORDERS), batch_schema(LINES)],
        False,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code.

    The exit code is 1 if a strict load stops on a constraint violation, 2 for an invalid path or SQL statement, and
    3 for a concurrent write conflict.
    """
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:31}{query.__doc__.splitlines()[0]}")
        return 0
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except LoadStopped as error:
        _show(args, error.report)
        print(error, file=sys.stderr)
        return 1
    except AnalysisException as error:
        print(error.getMessage(), file=sys.stderr)
        return 2
    except WriteConflict as conflict:
        print(conflict, file=sys.stderr)
        return 3
    return 0


def _download(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch users, their calls, orders and lines, and the catalogues from the API. Run again to resume."""
    source = HttpSource(args.base_url, connections=args.connections, pause=args.pause)
    download = Download(
        spark, source, response_log(spark, args.log), {USERS.name: args.user_pages - 1}
    )
    download.run()
    outcomes = download.requests().selectExpr(
        "recurso", "n_records IS NOT NULL AS settled"
    )
    _show(args, outcomes.groupBy("recurso", "settled").count())


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn API responses into five staged CSV tables, with users completed from their calls and cleaned."""
    _show(
        args, extract(_read_response_log(spark, args.log), Staging(spark, args.staging))
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the staged tables into the warehouse and audit it. Safe to run again."""
    warehouse = _open_warehouse(spark, args)
    report = (load_strictly if args.strict else load)(
        warehouse, Staging(spark, args.staging).batches()
    )
    _show(args, report, audit(warehouse))


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the quarantined rows whose parents have arrived since."""
    _show(args, stage_counts(reload_quarantine(Warehouse(spark, args.warehouse))))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one staged table into the warehouse, so that its latest versions replace the stored rows."""
    table = TABLES_BY_NAME[args.table]
    merged = merge(
        Warehouse(spark, args.warehouse),
        table,
        Staging(spark, args.staging).read(table),
    )
    _show(args, merged.groupBy("outcome").count())


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a warehouse table's current rows to one sorted folder, folding in its loads and merges."""
    Warehouse(spark, args.warehouse).storage[args.table].compact()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract, load and report in one run."""
    result = refresh(
        _read_response_log(spark, args.log),
        Staging(spark, args.staging),
        _open_warehouse(spark, args),
    )
    _show(args, result.loaded, result.orphans, *result.reports.values())


def _bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a new warehouse from a dataset's raw batches and calls."""
    data = Dataset(spark, args.data)
    result = bootstrap(
        data.batches(),
        data.calls,
        Staging(spark, args.staging),
        Warehouse(spark, args.warehouse),
    )
    _show(args, result.loaded, result.orphans, *result.reports.values())


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute one of the three standing reports from the warehouse."""
    _write_or_show(args, register_view(Dataset(spark, args.warehouse), args.view))


def _save_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the monthly and customer reports that are saved in the warehouse up to date with the latest loads."""
    for report_cls in (MaterializedMonthlyOrders, MaterializedCustomerSummary):
        report = report_cls(Warehouse(spark, args.warehouse))
        report.refresh()
        _show(args, report.read())


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over the warehouse's five tables and three report views."""
    warehouse = Dataset(spark, args.warehouse)
    warehouse.register_tables()
    register_views(warehouse)
    _write_or_show(args, spark.sql(args.statement))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the warehouse's rows into a relational database, skipping those that it holds, and create its views."""
    database = Database(
        spark,
        args.url,
        json.loads(args.properties.read_text()) if args.properties else None,
    )
    export(Dataset(spark, args.warehouse), database, args.all_constraints)
    _show(args, control_totals(database))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over folders in which Parquet files arrive."""
    job_cls, schemas, needs_warehouse = _STREAMING_JOBS[args.job]
    if len(args.inbox) != len(schemas) or (needs_warehouse and not args.warehouse):
        raise SystemExit(
            f"{args.job} needs {len(schemas)} inbox(es){' and --warehouse' if needs_warehouse else ''}."
        )
    job = job_cls(
        spark,
        args.state,
        *([Warehouse(spark, args.warehouse)] if needs_warehouse else []),
    )
    options = {"maxFilesPerTrigger": args.max_files} if args.max_files else {}
    streams = (
        spark.readStream.load(path, "parquet", schema, **options)
        for schema, path in zip(schemas, args.inbox)
    )
    job.start(*streams, every=args.every).awaitTermination()
    _show(args, job.read())


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a dataset."""
    _write_or_show(args, all_queries()[args.name](spark, args.data))


def _folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that hold a written table's current rows. Its other folders are superseded or unfinished."""
    try:
        folders = Table(spark, args.table).folders()
    except ValueError as error:
        raise SystemExit(error) from None
    if not folders:
        raise SystemExit(f"No table has been written to {args.table}.")
    print(*folders, sep="\n")


def _read_response_log(spark: SparkSession, location: str) -> DataFrame:
    log_table = response_log(spark, location)
    return (
        log_table.read()
        if log_table.version()
        else spark.read.schema(RESPONSES_SCHEMA).parquet(location)
    )


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, Dataset(spark, args.seed) if args.seed else None
    )


def _show(args: argparse.Namespace, *results: DataFrame) -> None:
    for result in results:
        result.show(args.rows, truncate=80)


def _write_or_show(args: argparse.Namespace, result: DataFrame) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(args, result)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trastienda", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of each result to print"
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    subparsers.add_parser(
        "list", help="List the ready-made queries and what each returns."
    )

    def add_command(
        name: str, handler: Callable[..., None], *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return subparser

    download_cmd = add_command("download", _download, "log")
    download_cmd.add_argument("--base-url", required=True, help="where the API lives")
    download_cmd.add_argument(
        "--user-pages",
        type=int,
        required=True,
        help="how many random draws of users to ask for",
    )
    download_cmd.add_argument(
        "--connections",
        type=int,
        default=HttpSource.connections,
        help="requests at a time",
    )
    download_cmd.add_argument(
        "--pause", type=float, default=HttpSource.pause, help="seconds between requests"
    )

    add_command("extract", _extract, "log", "staging")

    load_cmd = add_command("load", _load, "staging", "warehouse")
    load_cmd.add_argument(
        "--strict",
        action="store_true",
        help="stop at a violation instead of quarantining it",
    )
    for seedable_cmd in (
        load_cmd,
        add_command("refresh", _refresh, "log", "staging", "warehouse"),
    ):
        seedable_cmd.add_argument(
            "--seed", help="a dataset whose stored tables a new warehouse starts from"
        )
    add_command("bootstrap", _bootstrap, "data", "staging", "warehouse")
    mergeable_tables = [
        name for name, table in TABLES_BY_NAME.items() if len(table.unique_keys) == 1
    ]
    add_command("merge", _merge, "staging", "warehouse").add_argument(
        "table", choices=mergeable_tables
    )
    add_command("compact", _compact, "warehouse").add_argument(
        "table", choices=TABLES_BY_NAME
    )
    add_command("reload", _reload, "warehouse")
    add_command("save-reports", _save_reports, "warehouse")

    report_cmd = add_command("report", _report, "warehouse")
    report_cmd.add_argument("view", choices=VIEWS)
    sql_cmd = add_command("sql", _sql, "warehouse")
    sql_cmd.add_argument("statement")
    query_cmd = add_command("query", _query, "data")
    query_cmd.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    for output_cmd in (report_cmd, sql_cmd, query_cmd):
        output_cmd.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )

    export_cmd = add_command("export", _export, "warehouse")
    export_cmd.add_argument("--url", required=True, help="the database's JDBC URL")
    export_cmd.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of JDBC properties, such as the credentials",
    )
    export_cmd.add_argument(
        "--all-constraints",
        action="store_true",
        help="also declare lengths, checks and links",
    )

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("job", choices=_STREAMING_JOBS)
    stream_cmd.add_argument(
        "--inbox",
        required=True,
        nargs="+",
        help="where files arrive; orders before lines",
    )
    stream_cmd.add_argument(
        "--state", required=True, help="the folder for the job's progress and tables"
    )
    stream_cmd.add_argument("--warehouse", help=_LOCATION_HELP["warehouse"])
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_cmd.add_argument(
        "--max-files", type=int, help="most files of an inbox in one micro-batch"
    )

    add_command("folders", _folders).add_argument(
        "table", help="the table's folder, such as <warehouse>/pedidos"
    )
    return parser
