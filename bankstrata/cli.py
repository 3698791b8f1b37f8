"""Load, clean and report on retail-banking data. Directories may be paths or URIs that Spark can read."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.feeds import ACCOUNTS, CREDITS, FEEDS, LOANS, TRANSACTIONS, Feed
from bankstrata.plans.bronze.archiving import (
    archive_feeds,
    list_archived_uploads,
    snapshot_raw_files,
)
from bankstrata.plans.bronze.intake import list_changed_files
from bankstrata.plans.catalog import JOBS, get_job_defaults, parse_settings, run_job
from bankstrata.plans.lakehouse import Lakehouse
from bankstrata.plans.publishing import TransactionPublisher
from bankstrata.plans.silver.backfill import backfill_silver
from bankstrata.plans.silver.compaction import (
    compact_by_month,
    summarize_monthly_partitions,
)
from bankstrata.plans.silver.handover import (
    PREVIEW_ROWS,
    CsvKpiReport,
    export_silver_tables,
)
from bankstrata.plans.silver.loads import SilverLoad
from bankstrata.plans.silver.merges import MERGED_TABLES
from bankstrata.plans.silver.reloads import reload_linked_accounts
from bankstrata.runtime import materialize, session_builder
from bankstrata.sources.archive import landed_between, read_archive, read_current
from bankstrata.sources.checkpoints import CheckpointStore, read_legacy_checkpoints
from bankstrata.sources.tables import WRITE_OPTIONS, SnapshotTable, open_table
from bankstrata.streaming.bursts import detect_bursts
from bankstrata.streaming.matching import match_loans_to_credits, build_salt_plan
from bankstrata.streaming.merging import merge_stream
from bankstrata.streaming.runner import stream_archive
from bankstrata.streaming.silver import SilverStream, deduplicate_transactions
from bankstrata.streaming.totals import update_customer_totals, keep_daily_totals

_TRANSACTION_STREAMS = {
    "dedup": deduplicate_transactions,
    "daily-totals": keep_daily_totals,
    "bursts": detect_bursts,
}
_MERGED_TABLES = {table.name.replace("_", "-"): table for table in MERGED_TABLES}


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load all six feeds into silver and rebuild the KPIs in gold."""
    lakehouse = Lakehouse(
        spark,
        args.root,
        args.strict,
        args.silver_format,
        [_resolve_feed(name, args) for name in FEEDS],
    )
    lakehouse.run(args.started_at)
    return lakehouse.control_totals()


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean one feed's new files, load them into silver and advance its checkpoint."""
    paths = (args.bronze, args.silver, args.checkpoints)
    job = SilverLoad(
        spark, _resolve_feed(args.feed, args), *paths, args.strict, args.silver_format
    )
    run_no = job.run(args.started_at).run_no
    job.null_report().filter(F.col("run_no") == run_no).show(truncate=False)
    return job.read_silver()


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reprocess past runs of one feed from their bronze files and overwrite their silver rows."""
    runs = range(args.runs[0], args.runs[1] + 1)
    options = (args.strict, args.silver_format, args.allow_fewer_rows)
    backfilled_runs = backfill_silver(
        spark, _resolve_feed(args.feed, args), args.bronze, args.silver, runs, *options
    )
    return (
        open_table(spark, f"{args.silver}/{args.feed}")
        .read()
        .filter(F.col("run_no").isin(backfilled_runs))
    )


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append new transactions to silver and overwrite their monthly totals in gold, without directory renames."""
    paths = (args.bronze, args.silver, args.gold, args.checkpoints)
    publisher = TransactionPublisher(
        spark, *paths, _resolve_feed(TRANSACTIONS.name, args)
    )
    publisher.run(args.started_at)
    return publisher.control_totals()


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and stream one feed's unprocessed files into silver, stopping once the backlog is processed."""
    paths = (args.bronze, args.silver, args.checkpoints)
    job = SilverStream(
        spark, _resolve_feed(args.feed, args), *paths, args.strict, args.silver_format
    )
    job.run()
    return job.read_silver()


def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the rows of all new files, typed but uncleaned, to the bronze archive."""
    feeds = [_resolve_feed(name, args) for name in FEEDS]
    reports = archive_feeds(spark, args.bronze, args.archive, args.started_at, feeds)
    since = min(report.checkpoint_before or datetime.min for report in reports)
    return landed_between(
        list_archived_uploads(spark, args.archive), since, None
    ).orderBy("landed_at", "source_file")


def capture(spark: SparkSession, args: Namespace) -> DataFrame:
    """Snapshot source files as raw text in an archive directory for the file audits."""
    return snapshot_raw_files(spark, args.bronze, args.archive, args.after).select(
        "path", "modified_at"
    )


def follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a table from new Parquet files in the archive."""
    paths = (args.table, args.checkpoints)
    # Merges and loan-credit matching depend on arrival order, which batching a backlog by file would break.
    if merged_table := _MERGED_TABLES.get(args.result):
        return merge_stream(
            merged_table, stream_archive(spark, args.archive, merged_table.feed), *paths
        )
    if args.result == "loan-credit":
        salt_plan = build_salt_plan(
            read_archive(spark, args.archive, LOANS),
            read_archive(spark, args.archive, CREDITS),
        )
        loans, credits = (
            stream_archive(spark, args.archive, feed) for feed in (LOANS, CREDITS)
        )
        return match_loans_to_credits(loans, credits, *paths, salt_plan)

    transactions = stream_archive(
        spark, args.archive, TRANSACTIONS, args.files_per_batch
    )
    if args.result == "customer-totals":
        account_owners = materialize(
            read_current(spark, args.archive, ACCOUNTS, "customer_id"), "owners"
        )
        return update_customer_totals(transactions, account_owners, *paths)
    return _TRANSACTION_STREAMS[args.result](transactions, *paths)


def reload_accounts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean a full CSV dump of accounts, validate it against customers and branches, and append it to silver."""
    dump_paths = (args.accounts, args.customers, args.branches)
    return reload_linked_accounts(
        spark, *dump_paths, args.silver, args.silver_format, args.multiline
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Append the silver rows to one unpartitioned CSV directory per feed, with source column names as headers."""
    silver = Lakehouse(spark, args.root, silver_format=args.silver_format).read_silver()
    export_silver_tables(
        spark,
        lambda feed: silver[feed.name].filter(F.col("run_no") >= args.from_run),
        args.folder,
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Preview the five KPIs computed from silver tables stored as CSV."""
    kpi_report = CsvKpiReport(spark, args.silver, multiline=not args.single_lines)
    for name in kpi_report.kpis:
        print(name)
        kpi_report.preview(name).show(PREVIEW_ROWS, truncate=False)
    return kpi_report.summary()


def pending(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files that the next run would load."""
    return list_changed_files(
        spark, args.bronze, args.checkpoints, args.started_at or datetime.now(UTC)
    )


def adopt_checkpoints(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a legacy loader's checkpoints from the bronze directories."""
    legacy_checkpoints = materialize(
        read_legacy_checkpoints(spark, args.bronze), "old-checkpoints"
    )
    CheckpointStore(spark, args.checkpoints).adopt(legacy_checkpoints)
    return legacy_checkpoints


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the Parquet silver transactions into a table partitioned by month."""
    compact_by_month(
        open_table(spark, f"{args.silver}/{TRANSACTIONS.name}").read(), args.table
    )
    return summarize_monthly_partitions(spark, args.table)


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the committed rows of a table."""
    return open_table(spark, args.table).read()


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List table directories that are obsolete or were orphaned by interrupted writes. Nothing is deleted."""
    table = open_table(spark, args.table)
    is_versioned = isinstance(table, SnapshotTable)
    for path in (
        table.superseded_folders(args.keep_versions)
        if is_versioned
        else table.leftover_folders()
    ):
        print(path)


def job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job on the bronze archive. Use the 'jobs' command to list the available jobs."""
    return run_job(spark, args.name, args.archive, args.output, **args.settings)


def _resolve_feed(name: str, args: Namespace) -> Feed:
    feed = replace(
        FEEDS[name], multiline=args.multiline, timestamp_format=args.timestamp_format
    )
    return feed.with_null_limits(dict(getattr(args, "max_nulls", [])))


def _null_limit(text: str) -> tuple[str, float]:
    column, _, fraction = text.partition("=")
    if not any(column in feed.columns for feed in FEEDS.values()):
        raise ArgumentTypeError(f"no feed has a column {column!r}")
    if not 0 <= float(fraction) <= 1:
        raise ArgumentTypeError(f"a share lies between 0 and 1, unlike {fraction}")
    return column, float(fraction)


_ARGUMENTS = {
    "root": {"help": "folder that holds bronze/, silver/, gold/ and checkpoints/"},
    "folder": {"help": "folder that gets one subfolder per feed"},
    "feed": {"choices": sorted(FEEDS)},
    "name": {"choices": sorted(JOBS), "metavar": "NAME"},
    "result": {
        "choices": [
            *_TRANSACTION_STREAMS,
            "customer-totals",
            "loan-credit",
            *_MERGED_TABLES,
        ]
    },
    "--archive": {
        "required": True,
        "help": "folder of the bronze archive's Parquet tables",
    },
    "--bronze": {
        "required": True,
        "help": "folder with one subfolder of delivered files per feed",
    },
    "--silver": {"required": True, "help": "folder with one silver table per feed"},
    "--gold": {"required": True, "help": "folder of the gold tables"},
    "--runs": {
        "required": True,
        "type": int,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "the runs to redo",
    },
    "--allow-fewer-rows": {
        "action": "store_true",
        "help": "redo a run even if some of its bronze rows are gone",
    },
    "--single-lines": {
        "action": "store_true",
        "help": "no value holds a line break, so tasks can share a file",
    },
    "--checkpoints": {
        "required": True,
        "help": "folder of the checkpoints; each stream needs its own",
    },
    "--table": {"required": True, "help": "folder of the table"},
    "--output": {"help": "folder in which to store the result"},
    "--accounts": {"required": True, "help": "CSV file or folder with all accounts"},
    "--customers": {"required": True, "help": "CSV file or folder with all customers"},
    "--branches": {"required": True, "help": "CSV file or folder with all branches"},
    "--strict": {
        "action": "store_true",
        "help": "use the strict schemas and cleaning rules",
    },
    "--silver-format": {"choices": list(WRITE_OPTIONS), "default": "parquet"},
    "--multiline": {
        "action": "store_true",
        "help": "quoted CSV values may hold line breaks",
    },
    "--timestamp-format": {
        "help": "Spark pattern of the transaction times, if they are not ISO"
    },
    "--started-at": {
        "type": datetime.fromisoformat,
        "help": "take files up to this UTC time (default: now)",
    },
    "--files-per-batch": {
        "type": int,
        "help": "for dedup, totals and bursts: the most files in one batch",
    },
    "--after": {
        "type": datetime.fromisoformat,
        "help": "only files modified after this UTC time",
    },
    "--from-run": {
        "type": int,
        "default": 1,
        "help": "leave out the rows of earlier runs",
    },
    "--keep-versions": {
        "type": int,
        "default": 2,
        "help": "how many versions must stay readable (default: 2)",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "SETTING=VALUE",
        "help": "change one of the settings that 'jobs' lists; may be repeated",
    },
    "--max-nulls": {
        "type": _null_limit,
        "action": "append",
        "default": [],
        "metavar": "COLUMN=SHARE",
        "help": "refuse a batch in which a greater share of this column is null; may be repeated",
    },
}
_CLEANING_OPTIONS = ("--strict", "--silver-format", "--multiline", "--timestamp-format")
_COMMANDS = {
    run: ("root", "--started-at", "--max-nulls", *_CLEANING_OPTIONS),
    load: (
        "feed",
        "--bronze",
        "--silver",
        "--checkpoints",
        "--started-at",
        "--max-nulls",
        *_CLEANING_OPTIONS,
    ),
    backfill: (
        "feed",
        "--bronze",
        "--silver",
        "--runs",
        "--allow-fewer-rows",
        *_CLEANING_OPTIONS,
    ),
    publish: (
        "--bronze",
        "--silver",
        "--gold",
        "--checkpoints",
        "--started-at",
        "--multiline",
        "--timestamp-format",
    ),
    stream: ("feed", "--bronze", "--silver", "--checkpoints", *_CLEANING_OPTIONS),
    archive: (
        "--bronze",
        "--archive",
        "--started-at",
        "--max-nulls",
        "--multiline",
        "--timestamp-format",
    ),
    capture: ("--bronze", "--archive", "--after"),
    follow: ("result", "--archive", "--table", "--checkpoints", "--files-per-batch"),
    reload_accounts: (
        "--accounts",
        "--customers",
        "--branches",
        "--silver",
        "--silver-format",
        "--multiline",
    ),
    export: ("root", "folder", "--from-run", "--silver-format"),
    report: ("--silver", "--single-lines"),
    pending: ("--bronze", "--checkpoints", "--started-at"),
    adopt_checkpoints: ("--bronze", "--checkpoints"),
    compact: ("--silver", "--table"),
    show: ("--table",),
    superseded: ("--table", "--keep-versions"),
    job: ("name", "--archive", "--output", "--set"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="bankstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser(
        "jobs", help="List the jobs over the bronze archive."
    ).set_defaults(command=None)
    return parser


def _print_jobs() -> None:
    for name, job_fn in JOBS.items():
        settings = (
            f" Settings: {', '.join(get_job_defaults(name))}."
            if get_job_defaults(name)
            else ""
        )
        print(f"{name}: {inspect.getdoc(job_fn).splitlines()[0]}{settings}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        _print_jobs()
        return
    if args.command is job:
        try:
            args.settings = parse_settings(args.name, args.set)
        except ValueError as exc:
            parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bankstrata").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    result = args.command(spark, args)
    if result is not None:
        result.show(PREVIEW_ROWS, truncate=False)
