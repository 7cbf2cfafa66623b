"""Run the back-office jobs. Each job reads its inputs from <data>/<name>.parquet and writes its tables to <out>."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from clerkwork.operators import ranges
from clerkwork.operators.addresses.eligibility import MoveRules
from clerkwork.operators.ingest.lookback import LOOKBACK_DAYS
from clerkwork.plans.address_run import AddressInputs, apply_address_changes
from clerkwork.plans.file_ingest import FileIngest, recover_ledger
from clerkwork.plans.order_audit import audit_order_changes
from clerkwork.plans.portfolio_quotes import fetch_last_quotes, fetch_symbol_quotes
from clerkwork.plans.report_store import ReportStore
from clerkwork.plans.workbook_conversion import WorkbookConverter
from clerkwork.queries import AREAS, get_queries
from clerkwork.sinks.outbox import Outbox
from clerkwork.sinks.tables import HistoryTable, RunStore
from clerkwork.sources.catalog import read_table, scan_table
from clerkwork.sources.file_feeds import TableFeed, folder_feed
from clerkwork.sources.ledgers import DatabaseLedger, Ledger, StoredLedger
from clerkwork.sources.object_stores import FolderStore, ObjectStore, TableStore
from clerkwork.sources.quote_providers import TableProvider
from clerkwork.streaming.addresses import AddressChangeStream, MoveIntakeStream
from clerkwork.streaming.ingest import (
    FileIngestStream,
    JobStatusStream,
    LoadedRangesStream,
)
from clerkwork.streaming.job import StreamJob, stream_table, create_tick_stream
from clerkwork.streaming.orders import DailyCountStream, OrderAuditStream
from clerkwork.streaming.quotes import LastQuoteStream
from clerkwork.streaming.workbooks import WorkbookArrivalStream, WorkbookFolderStream

QUERIES = {
    name: function for area in AREAS for name, function in get_queries(area).items()
}
STREAMS = [
    "order-audit",
    "order-counts",
    "workbooks",
    "watch-store",
    "files",
    "job-status",
    "loaded-ranges",
    "last-quotes",
    "move-intake",
    "address-changes",
]


def date_ranges(spark: SparkSession, args: Namespace) -> None:
    """Collapse a date column of any table into ranges of consecutive days."""
    df = spark.read.parquet(f"{args.data}/{args.table}.parquet")
    ranges.date_ranges(
        df, args.date, args.keys, include_last=not args.closed_only
    ).write.parquet(args.out)


def apply_moves(spark: SparkSession, args: Namespace) -> None:
    """Apply the change-of-address feed to the member tables."""
    inputs = AddressInputs.read(spark, args.data)
    store = RunStore(spark, args.out)
    if args.after_last_run:
        inputs = inputs.after(store)
    if args.delivery:
        inputs = inputs.with_delivery(read_table(spark, args.delivery, "address_moves"))
    apply_address_changes(
        inputs, store, MoveRules(args.export_date, args.exclude), args.run_time
    )


def audit_orders(spark: SparkSession, args: Namespace) -> None:
    """Audit the captured order updates."""
    audit = HistoryTable(spark, f"{args.out}/audit")
    outbox = Outbox(spark, f"{args.out}/outbox")
    images = scan_table(spark, args.data, "order_images")
    audit_order_changes(images, audit, outbox, args.run_time, columns=args.columns)


def _create_object_store(spark: SparkSession, args: Namespace) -> ObjectStore:
    return (
        FolderStore(spark, args.store)
        if args.store
        else TableStore(scan_table(spark, args.data, "stored_objects"))
    )


def convert_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Convert workbooks with arrival events to CSV and load them into the report table."""
    converter = WorkbookConverter(spark, _create_object_store(spark, args), args.out)
    convert = converter.backfill if args.backfill else converter.handle_arrivals
    outcomes = convert(scan_table(spark, args.data, "arrival_events"))
    ReportStore(spark, args.out).load(converter.read_rows(outcomes))
    outcomes.groupBy("outcome").count().show()


def _create_ledger(spark: SparkSession, args: Namespace) -> Ledger:
    if args.ledger_url:
        return DatabaseLedger(spark, args.ledger_url, "ingest_ledger")
    return StoredLedger(
        spark,
        f"{args.out}/ledger",
        earlier=scan_table(spark, args.data, "ingest_ledger"),
    )


def ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest recent files that are not yet recorded in the ledger."""
    feed = (
        folder_feed(spark, args.source)
        if args.source
        else TableFeed(scan_table(spark, args.data, "source_files"))
    )
    job = FileIngest(
        spark,
        feed,
        _create_ledger(spark, args),
        Outbox(spark, f"{args.out}/outbox"),
        args.target,
        args.out,
    )
    job.run(args.run_time, args.lookback_days).summary.show(truncate=False)


def recover_ingest(spark: SparkSession, args: Namespace) -> None:
    """Close ledger jobs left open by a crash."""
    recover_ledger(spark, _create_ledger(spark, args), args.out, args.run_time).groupBy(
        "needs_retry"
    ).count().show()


def fetch_quotes(spark: SparkSession, args: Namespace) -> None:
    """Fetch portfolio quotes for the last trading day or for a date range."""
    portfolios = scan_table(spark, args.data, "portfolio_symbols")
    provider = TableProvider(scan_table(spark, args.data, "symbol_quotes"))
    as_of = args.run_time.date()
    if args.since:
        result = fetch_symbol_quotes(portfolios, provider, args.since, as_of)
    else:
        result = fetch_last_quotes(portfolios, provider, as_of)
    result.quotes.write.parquet(f"{args.out}/quotes")
    result.failures.write.parquet(f"{args.out}/failures")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on new files in its source table. A restart resumes from the checkpoint."""
    job = _create_stream_job(spark, args)
    source = (
        stream_table(spark, args.data, job.feed)
        if job.feed
        else create_tick_stream(spark)
    )
    job.start(source, args.every).awaitTermination()


def _create_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    rules = MoveRules(args.export_date, args.exclude)
    match args.job:
        case "order-audit":
            return OrderAuditStream(spark, args.out)
        case "order-counts":
            return DailyCountStream(spark, args.out)
        case "workbooks":
            return WorkbookArrivalStream(
                WorkbookConverter(spark, _create_object_store(spark, args), args.out)
            )
        case "watch-store":
            return WorkbookFolderStream(
                WorkbookConverter(spark, _create_object_store(spark, args), args.out)
            )
        case "files":
            return FileIngestStream(
                spark, args.out, args.target or f"{args.out}/target"
            )
        case "job-status":
            return JobStatusStream(spark, args.out)
        case "loaded-ranges":
            return LoadedRangesStream(spark, args.out)
        case "last-quotes":
            return LastQuoteStream(
                spark, args.out, scan_table(spark, args.data, "portfolio_symbols")
            )
        case "move-intake":
            return MoveIntakeStream(
                spark, args.out, AddressInputs.read(spark, args.data).registry, rules
            )
        case "address-changes":
            inputs = AddressInputs.read(spark, args.data)
            return AddressChangeStream(
                spark, args.out, inputs.registry, inputs.products, rules
            )


def query(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a predefined query."""
    QUERIES[args.name](spark, args.data).write.parquet(args.out)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="clerkwork", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        handler: Callable[[SparkSession, Namespace], None], with_run_time: bool = True
    ) -> ArgumentParser:
        command = commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(run=handler)
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--out", required=True, help="folder of the job's own tables"
        )
        if with_run_time:
            now = datetime.now().replace(microsecond=0)
            help_text = (
                "time of the run, by default now; give the same time to retry a run"
            )
            command.add_argument(
                "--run-time", type=datetime.fromisoformat, default=now, help=help_text
            )
        return command

    command = add_command(date_ranges, with_run_time=False)
    command.add_argument("--table", required=True)
    command.add_argument("--date", required=True, help="the date or time column")
    command.add_argument("--keys", nargs="+", default=[], help="columns to group by")
    command.add_argument(
        "--closed-only", action="store_true", help="leave out each key's last range"
    )

    command = add_command(apply_moves)
    command.add_argument(
        "--export-date",
        required=True,
        type=datetime.fromisoformat,
        help="when addresses were sent",
    )
    command.add_argument(
        "--exclude", nargs="+", default=[], metavar="ID", help="members to leave alone"
    )
    command.add_argument(
        "--after-last-run",
        action="store_true",
        help="start from the tables of the last run in <out>",
    )
    command.add_argument("--delivery", help="Parquet file or folder of new feed rows")

    command = add_command(audit_orders)
    command.add_argument(
        "--columns", nargs="+", help="order columns to keep, by default all"
    )

    command = add_command(convert_workbooks, with_run_time=False)
    command.add_argument(
        "--store",
        help="folder of <bucket>/<key> files, instead of the table stored_objects",
    )
    command.add_argument(
        "--backfill",
        action="store_true",
        help="convert the unannounced workbooks instead",
    )

    ingest = add_command(ingest_files)
    ingest.add_argument(
        "--target", required=True, help="folder in which the files land"
    )
    ingest.add_argument(
        "--source",
        help="folder of <yyyy>/<MM>/<name> files, instead of the table source_files",
    )
    ingest.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    for command in (ingest, add_command(recover_ingest)):
        command.add_argument(
            "--ledger-url",
            help="JDBC URL of a database that holds the table ingest_ledger",
        )

    command = add_command(stream, with_run_time=False)
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "--every",
        help='interval such as "1 minute"; by default stop when the backlog is done',
    )
    command.add_argument(
        "--store", help="for workbooks and watch-store, as in convert-workbooks"
    )
    command.add_argument(
        "--target", help="for files: where they land, by default <out>/target"
    )
    command.add_argument(
        "--export-date",
        type=datetime.fromisoformat,
        help="for moves; by default each arrival",
    )
    command.add_argument(
        "--exclude",
        nargs="+",
        default=[],
        metavar="ID",
        help="for moves: members to leave alone",
    )

    add_command(fetch_quotes).add_argument(
        "--since", type=date.fromisoformat, help="first day of the period"
    )
    add_command(query, with_run_time=False).add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(SparkSession.builder.appName("clerkwork").getOrCreate(), args)
