"""Load, build, stream and query a subscription warehouse."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from subtide.catalog import QUERIES, TABLES, register_views
from subtide.defaults import DAYS_BACK, LOOKBACK_DAYS
from subtide.errors import SubtideError
from subtide.plans import (
    analytics,
    billing_run,
    feed_load,
    full_run,
    ingest,
    maintenance,
    reporting,
)
from subtide.session import build_session
from subtide.sources.csv_files import write_csv
from subtide.sources.folders import TableFolder, shallow_clone_tables, open_tables
from subtide.sources.tables import ACTIVITIES, EVENT_ACTIVITY, RAW_TABLES
from subtide.sources.warehouse import DEFAULT_GRAIN, GRAINS, Warehouse
from subtide.streaming import activity, alerts, kpis, tickets
from subtide.streaming.ingest import start_activity_ingest
from subtide.streaming.runner import Inbox, await_streams

CommandHandler = Callable[[SparkSession, Namespace], object]

_ACTIVITY_TYPES = {activity_type.name: activity_type for activity_type in ACTIVITIES}
_STREAMS = {
    "ingest": start_activity_ingest,
    "daily-activity": activity.start_daily_activity,
    "sessions": activity.start_user_sessions,
    "daily-kpis": kpis.start_daily_kpis,
    "tickets": tickets.start_ticket_state,
    "payment-alerts": alerts.start_payment_alerts,
}


def _days_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--grain": {
        "choices": GRAINS,
        "default": DEFAULT_GRAIN,
        "help": "period by which a new warehouse splits tables",
    },
    "--key-buckets": {
        "type": int,
        "help": "buckets of a new warehouse's key indexes; by default one per core",
    },
    "--feed": {
        "required": True,
        "help": "the customer CSV: a file or a folder of files",
    },
    "--date-format": {
        "help": "Spark pattern of the feed's dates, such as MM/dd/yyyy; by default ISO"
    },
    "--inbox": {
        "required": True,
        "help": "folder that holds incoming_events.parquet and its two siblings",
    },
    "--location": {
        "required": True,
        "help": "a warehouse, or a folder of <table>.parquet",
    },
    "--export-dir": {"required": True, "help": "folder for the CSV exports"},
    "--run-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the last complete day, as yyyy-MM-dd",
    },
    "--run-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the time to stamp on the rows",
    },
    "--lookback-days": {
        "type": _days_or_all,
        "default": LOOKBACK_DAYS,
        "help": "reach of a first run, or 'all'",
    },
    "--days-back": {
        "type": int,
        "default": DAYS_BACK,
        "help": "history in the customer-by-day table",
    },
    "--force-reload": {
        "action": "store_true",
        "help": "replace loaded customers, and empty their activity",
    },
    "--force-rebuild": {
        "action": "store_true",
        "help": "empty the activity tables and load them afresh",
    },
    "--no-rebuild": {"action": "store_true", "help": "fail rather than replace tables"},
    "--strict": {"action": "store_true", "help": "fail rather than quarantine rows"},
    "--kind": {
        "required": True,
        "choices": _ACTIVITY_TYPES,
        "help": "kind of activity",
    },
    "--user-daily": {
        "action": "store_true",
        "help": "also export the large customer-by-day table",
    },
    "--user-daily-limit": {"type": int, "help": "export only this many of its rows"},
    "--interval": {"help": "keep running with a batch this often, such as '5 minutes'"},
    "--files-per-batch": {"type": int, "help": "most files of one kind in a batch"},
    "--state-partitions": {"type": int, "help": "partitions of a new stream's state"},
    "--keep-releases": {
        "required": True,
        "type": int,
        "help": "how many of the latest releases must stay readable",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--parquet": {"help": "write the result to this new folder"},
    "--csv": {"help": "export the result to this folder"},
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "one of %(choices)s"},
    "stream": {"choices": _STREAMS},
    "table": {"choices": TABLES, "metavar": "TABLE", "help": "such as raw.raw_events"},
    "statement": {
        "help": "Spark SQL over views such as raw_events and analytics_kpi_daily"
    },
}
_NEW_WAREHOUSE_OPTIONS = ("--warehouse", "--grain", "--key-buckets")
_FEED_OPTIONS = ("--feed", "--date-format")
_COMMANDS: dict[CommandHandler, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[CommandHandler], CommandHandler]:
    """Register the decorated function as a subcommand of the same name with the given options."""

    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[handler] = options
        return handler

    return register


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        getattr(args, "grain", DEFAULT_GRAIN),
        getattr(args, "key_buckets", None),
    )


def _output_results(df: DataFrame, args: Namespace) -> None:
    if args.parquet:
        df.write.parquet(args.parquet)
    if args.csv:
        write_csv(df, args.csv)
    if not (args.parquet or args.csv):
        df.show(truncate=False)


@_register_command(
    *(
        *_NEW_WAREHOUSE_OPTIONS,
        *_FEED_OPTIONS,
        "--inbox",
        "--export-dir",
        "--run-day",
        "--lookback-days",
        "--days-back",
    ),
    *("--force-reload", "--force-rebuild", "--strict"),
)
def _run(spark: SparkSession, args: Namespace) -> object:
    """Run the full daily pipeline: load, ingest, build and export."""
    report = full_run.run_warehouse(
        _open_warehouse(spark, args),
        feed_path=args.feed,
        inbox_dir=args.inbox,
        export_dir=args.export_dir,
        run_day=args.run_day,
        lookback_days=args.lookback_days,
        days_back=args.days_back,
        force_reload=args.force_reload,
        force_rebuild=args.force_rebuild,
        strict=args.strict,
    )
    return asdict(report)


@_register_command(*_NEW_WAREHOUSE_OPTIONS, "--location")
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse by shallow cloning existing raw tables. No data is copied."""
    shallow_clone_tables(
        _open_warehouse(spark, args), open_tables(spark, args.location), RAW_TABLES
    )


@_register_command(*_NEW_WAREHOUSE_OPTIONS, *_FEED_OPTIONS)
def _validate_feed(spark: SparkSession, args: Namespace) -> object:
    """Quarantine the feed rows that a load would reject, and count them by reason."""
    with feed_load.open_feed(spark, args.feed, args.date_format) as feed:
        return dict(
            feed_load.validate_feed(_open_warehouse(spark, args), feed)
            .groupBy("reason")
            .count()
            .collect()
        )


@_register_command(
    *_NEW_WAREHOUSE_OPTIONS, *_FEED_OPTIONS, "--force-reload", "--strict"
)
def _load_feed(spark: SparkSession, args: Namespace) -> object:
    """Load users, plans, subscriptions and NPS from the customer CSV."""
    with feed_load.open_feed(spark, args.feed, args.date_format) as feed:
        return feed_load.load_customers(
            _open_warehouse(spark, args),
            feed,
            force=args.force_reload,
            strict=args.strict,
        )


@_register_command(*_NEW_WAREHOUSE_OPTIONS, *_FEED_OPTIONS, "--run-time", "--strict")
def _refresh_attributes(spark: SparkSession, args: Namespace) -> object:
    """Overwrite user scores and revenue with the values from the customer CSV."""
    with feed_load.open_feed(spark, args.feed, args.date_format) as feed:
        return feed_load.refresh_attributes(
            _open_warehouse(spark, args), feed, args.run_time, strict=args.strict
        )


@_register_command(
    "--warehouse", "--inbox", "--run-day", "--lookback-days", "--force-rebuild"
)
def _ingest(spark: SparkSession, args: Namespace) -> object:
    """Incrementally append activity dated since the last bookmark."""
    options = {"lookback_days": args.lookback_days, "force_rebuild": args.force_rebuild}
    return ingest.ingest_activity(
        _open_warehouse(spark, args),
        TableFolder(spark, args.inbox),
        args.run_day,
        **options,
    )


@_register_command("--warehouse", "--inbox", "--kind")
def _append(spark: SparkSession, args: Namespace) -> object:
    """Append all incoming records with a new id, including late-arriving ones."""
    activity_type = _ACTIVITY_TYPES[args.kind]
    return ingest.append_batch(
        _open_warehouse(spark, args),
        activity_type,
        TableFolder(spark, args.inbox).read(activity_type.incoming),
    )


@_register_command("--warehouse", "--inbox", "--kind")
def _merge(spark: SparkSession, args: Namespace) -> object:
    """Upsert incoming records, keeping the latest state for each id."""
    activity_type = _ACTIVITY_TYPES[args.kind]
    return ingest.upsert_batch(
        _open_warehouse(spark, args),
        activity_type,
        TableFolder(spark, args.inbox).read(activity_type.incoming),
    )


@_register_command("--warehouse", "--run-day", "--lookback-days")
def _bill(spark: SparkSession, args: Namespace) -> object:
    """Issue the monthly invoices that are due."""
    return billing_run.issue_due_invoices(
        _open_warehouse(spark, args), args.run_day, lookback_days=args.lookback_days
    )


@_register_command("--warehouse", "--no-rebuild")
def _build_analytics(spark: SparkSession, args: Namespace) -> object:
    """Rebuild the star schema, daily KPIs and cohort retention."""
    return analytics.build_analytics(
        _open_warehouse(spark, args), rebuild=not args.no_rebuild
    )


@_register_command("--warehouse", "--inbox")
def _refresh_activity(spark: SparkSession, args: Namespace) -> object:
    """Store new events and update only the affected rows of the daily activity fact table."""
    incoming_events = TableFolder(spark, args.inbox).read(EVENT_ACTIVITY.incoming)
    return analytics.refresh_daily_activity(
        _open_warehouse(spark, args), incoming_events
    )


@_register_command("--warehouse", "--strict")
def _build_churn_summary(spark: SparkSession, args: Namespace) -> object:
    """Rebuild the churn mart from the raw layer."""
    return analytics.build_churn_summary(
        _open_warehouse(spark, args), strict=args.strict
    )


@_register_command("--warehouse", "--run-day", "--days-back", "--no-rebuild")
def _build_bi(spark: SparkSession, args: Namespace) -> object:
    """Rebuild the four BI tables."""
    warehouse = _open_warehouse(spark, args)
    return reporting.build_bi_report(
        warehouse, args.run_day, days_back=args.days_back, rebuild=not args.no_rebuild
    )


@_register_command("--warehouse", "--export-dir", "--user-daily", "--user-daily-limit")
def _export(spark: SparkSession, args: Namespace) -> object:
    """Export the BI tables as CSV."""
    options = {
        "include_user_daily": args.user_daily,
        "user_daily_limit": args.user_daily_limit,
    }
    return reporting.export_bi_report(
        _open_warehouse(spark, args), args.export_dir, **options
    )


@_register_command(
    "stream",
    *_NEW_WAREHOUSE_OPTIONS,
    "--inbox",
    "--interval",
    "--files-per-batch",
    "--state-partitions",
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a stream."""
    inbox = Inbox(
        args.inbox, args.interval, args.files_per_batch, args.state_partitions
    )
    await_streams(_STREAMS[args.stream](_open_warehouse(spark, args), inbox))


@_register_command("table", "--warehouse")
def _compact(spark: SparkSession, args: Namespace) -> object:
    """Compact a table by merging the folders created by appends."""
    return maintenance.compact(_open_warehouse(spark, args), TABLES[args.table])


@_register_command("--warehouse", "--keep-releases")
def _list_superseded(spark: SparkSession, args: Namespace) -> object:
    """List the folders referenced only by older releases."""
    return maintenance.list_superseded_folders(
        _open_warehouse(spark, args), args.keep_releases
    )


@_register_command("query", "--location", "--set", "--parquet", "--csv")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, check or model by name."""
    query = QUERIES[args.query]
    defaults = inspect.getfullargspec(query).kwonlydefaults or {}
    parsers = {date: date.fromisoformat, int: int}
    parameters = {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            raise SubtideError(
                f"{args.query} has no parameter {name}; it takes: {', '.join(defaults) or 'none'}"
            )
        parameters[name] = parsers.get(type(defaults[name]), str)(text)
    _output_results(query(spark, args.location, **parameters), args)


@_register_command("statement", "--warehouse", "--parquet", "--csv")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the latest release."""
    register_views(_open_warehouse(spark, args).current())
    _output_results(spark.sql(args.statement), args)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="subtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, print its result as JSON and return the exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("subtide").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except SubtideError as error:
        print(f"subtide: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result, indent=2))
    return 0
