"""Run the marketplace warehouse's jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from guildhall.plans import (
    database,
    discovery,
    landing,
    loading,
    maintenance,
    reporting,
    syncing,
)
from guildhall.plans.register import utc_now
from guildhall.queries.catalogue import all_queries
from guildhall.session import start_session
from guildhall.sources.database import Database
from guildhall.sources.warehouse import ConcurrentCommit, MissingTable, Warehouse
from guildhall.streaming import orders as order_streams
from guildhall.streaming.batches import Pace
from guildhall.streaming.landing import land_arriving_files
from guildhall.tables import (
    ALL_TABLES,
    CRAFTSMAN_REPORT,
    SITE3_ORDER_LOG,
    SOURCES,
    WAREHOUSE_TABLES,
    Table,
)

TABLES = {table.name: table for table in ALL_TABLES}

ARGUMENTS = {
    "warehouse": {"help": "the warehouse's root folder"},
    "table": {"choices": TABLES, "metavar": "table", "help": "a table's name"},
    "delivery": {
        "help": "a folder of CSV files, or a .parquet archive of their records"
    },
    "feed": {"help": "the folder in which new files appear"},
    "connection": {
        "help": "a JSON file with the url, properties, connections and table_names of a database"
    },
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "a query's name: %(choices)s",
    },
    "job": {
        "choices": ("land", "new-orders", "order-states", "report", "status-counts")
    },
    "catalogue": {"help": "the name of a Spark catalogue, such as spark_catalog"},
    "quarantine": {"help": "the Parquet folder that takes the rejected records"},
    "since": {
        "type": datetime.fromisoformat,
        "help": "the time of the first load to take back, in UTC",
    },
    "first_month": {"help": "yyyy-MM"},
    "last_month": {"help": "yyyy-MM, inclusive"},
    "--source": {
        "action": "append",
        "choices": [table.name for table in SOURCES],
        "help": "only this source table",
    },
    "--default": {
        "action": "append",
        "metavar": "COLUMN=VALUE",
        "help": "the value of an empty or absent cell",
    },
    "--start-afresh": {
        "action": "store_true",
        "help": "first recreate every table, empty",
    },
    "--max-rejected-share": {
        "type": float,
        "help": "change nothing if a table has more bad records, or no file",
    },
    "--at-once": {
        "action": "store_true",
        "help": "fill a second table first, and swap the rows in one transaction",
    },
    "--since-load": {
        "action": "store_true",
        "help": "also find changed rows by their load time",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "the load's time in UTC (default: now)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the date for ages (default: today; jobs keep the report's)",
    },
    "--split": {
        "type": datetime.fromisoformat,
        "help": "predictions learn from what came before this time",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "the time of the first load to take back",
    },
    "--since-last-read": {
        "action": "store_true",
        "help": "start from the last job that read the log, not any load",
    },
    "--month": {"action": "append", "help": "only this month, yyyy-MM"},
    "--interval": {
        "help": "keep running with a batch every, say, '1 minute' (default: stop when caught up)"
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing the first few"
    },
}

Command = Callable[[SparkSession, argparse.Namespace], None]
COMMANDS: dict[Command, Sequence[str]] = {}


class UnusedOption(ValueError):
    """Raised when a query is given a date option that it does not accept."""


def register_command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name that accepts the given `ARGUMENTS`."""

    def decorator(handler: Command) -> Command:
        COMMANDS[handler] = arguments
        return handler

    return decorator


@register_command("warehouse")
def create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create an empty warehouse, or initialize one from a directory of <table>.parquet files."""
    Warehouse.create(spark, args.warehouse)


@register_command(
    "warehouse",
    "delivery",
    "--source",
    "--default",
    "--start-afresh",
    "--max-rejected-share",
)
def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the source tables with a delivery of CSV files."""
    defaults = dict(pair.split("=", 1) for pair in args.default or [])
    warehouse = Warehouse(spark, args.warehouse)
    tables = _select_sources(args)
    landing.land_delivery(
        warehouse,
        args.delivery,
        tables,
        defaults,
        args.start_afresh,
        args.max_rejected_share,
    )


@register_command("catalogue", "delivery", "quarantine", "--output")
def land_catalogue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a delivery in every table of a catalogue's source* schemas, regardless of its columns."""
    _write_or_show(
        discovery.land_in_catalogue(
            spark, args.catalogue, args.delivery, args.quarantine
        ),
        args,
    )


@register_command("warehouse", "--load-time", "--as-of")
def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert rows with new ids into the warehouse and rebuild the report. Resumes an interrupted load."""
    warehouse = Warehouse(spark, args.warehouse)
    loading.load_warehouse(
        warehouse, args.load_time or utc_now(), _resolve_as_of(warehouse, args)
    )


@register_command("warehouse", "delivery", "--load-time", "--as-of", "--output")
def files_to_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start from empty tables, land a delivery, load it and read the report."""
    warehouse = Warehouse(spark, args.warehouse)
    report_df = loading.build_report_from_files(
        warehouse,
        args.delivery,
        args.load_time or utc_now(),
        _resolve_as_of(warehouse, args),
    )
    _write_or_show(report_df, args)


@register_command("warehouse", "--load-time", "--as-of")
def sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert new and changed rows from all sites and refresh the affected report rows."""
    warehouse = Warehouse(spark, args.warehouse)
    syncing.sync_warehouse(
        warehouse, args.load_time or utc_now(), _resolve_as_of(warehouse, args)
    )


@register_command("warehouse", "--load-time", "--since-last-read")
def apply_order_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert only the orders with new entries in site 3's log since the last load."""
    syncing.apply_order_log(
        Warehouse(spark, args.warehouse),
        args.load_time or utc_now(),
        args.since_last_read,
    )


@register_command("warehouse", "--as-of")
def rebuild_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fully rebuild the craftsman report, the customer report and the buyer sketches."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.transaction() as tx:
        reporting.rebuild_report(tx, _resolve_as_of(warehouse, args))
        reporting.rebuild_customer_report(tx)
        reporting.rebuild_buyer_sketches(tx)


@register_command("warehouse", "--as-of", "--since-load")
def refresh_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute stale report rows."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh_fn = (
        reporting.refresh_report_since_load
        if args.since_load
        else reporting.refresh_report
    )
    with warehouse.transaction() as tx:
        refresh_fn(tx, _resolve_as_of(warehouse, args))


@register_command("warehouse", "first_month", "last_month", "--as-of")
def backfill_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the report for a range of months, leaving other months unchanged."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.transaction() as tx:
        reporting.backfill_report(
            tx, args.first_month, args.last_month, _resolve_as_of(warehouse, args)
        )


@register_command("warehouse", "--month", "--output")
def read_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the stored craftsman report."""
    _write_or_show(
        reporting.read_report(Warehouse(spark, args.warehouse), args.month), args
    )


@register_command("warehouse", "table", "--output")
def read(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read any stored table, including quarantine tables."""
    _write_or_show(Warehouse(spark, args.warehouse).read(TABLES[args.table]), args)


@register_command("warehouse", "query", "--as-of", "--split", "--since", "--output")
def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an analysis, an audit or a job's dry run without modifying the warehouse."""
    query_fn = all_queries()[args.query]
    accepted_params = inspect.signature(query_fn).parameters
    date_options = {
        name: getattr(args, name)
        for name in ("as_of", "split", "since")
        if getattr(args, name)
    }
    if unused := sorted(date_options.keys() - accepted_params):
        raise UnusedOption(f"{args.query} takes no --{unused[0].replace('_', '-')}.")
    if "as_of" in accepted_params:
        date_options.setdefault("as_of", utc_now().date())
    _write_or_show(query_fn(spark, args.warehouse, **date_options), args)


@register_command("warehouse", "job", "feed", "--source", "--as-of", "--interval")
def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on an input directory: CSV files for 'land', Parquet files for all other jobs."""
    warehouse = Warehouse(spark, args.warehouse)
    options = Pace(args.interval)
    if args.job == "land":
        tables = _select_sources(args) if args.source else [SITE3_ORDER_LOG]
        active_jobs = [
            land_arriving_files(warehouse, args.feed, table, options)
            for table in tables
        ]
    elif args.job == "new-orders":
        active_jobs = [
            order_streams.load_new_orders(warehouse, args.feed, pace=options)
        ]
    elif args.job == "order-states":
        active_jobs = [order_streams.track_order_states(warehouse, args.feed, options)]
    elif args.job == "report":
        active_jobs = [
            order_streams.start_report_refresh(
                warehouse, args.feed, _resolve_as_of(warehouse, args), pace=options
            )
        ]
    else:
        active_jobs = [
            order_streams.count_status_changes(warehouse, args.feed, options)
        ]
    while active_jobs:
        active_jobs = [
            job for job in active_jobs if not job.awaitTermination(timeout=1)
        ]


@register_command("warehouse")
def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Truncate the report, fact, dimension and load register tables. Source tables are preserved."""
    maintenance.truncate_warehouse(Warehouse(spark, args.warehouse))


@register_command("warehouse", "since", "--as-of")
def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back all loads at or after the given time and update the report."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.roll_back_loads(warehouse, args.since, _resolve_as_of(warehouse, args))


@register_command("warehouse", "table")
def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the parts of a table fragmented by small appends or upserts."""
    maintenance.compact(Warehouse(spark, args.warehouse), TABLES[args.table])


@register_command("warehouse")
def purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Purge overwritten and deleted rows from table files, and list the obsolete paths you must then delete."""
    for path in maintenance.vacuum(Warehouse(spark, args.warehouse)):
        print(path)


@register_command("warehouse")
def unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the data directories not referenced by the latest commit."""
    for folder in maintenance.unused_folders(Warehouse(spark, args.warehouse)):
        print(folder)


@register_command("warehouse", "connection", "--source")
def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the source tables with data extracted from a database."""
    database.extract_sources(
        _create_database(spark, args),
        Warehouse(spark, args.warehouse),
        _select_sources(args),
    )


@register_command("warehouse", "connection")
def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the source and warehouse tables in a database and copy their rows there."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    database.export_tables(
        _create_database(spark, args), snapshot.read, (*SOURCES, *WAREHOUSE_TABLES)
    )


@register_command("warehouse", "connection", "--source")
def publish_sources(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a database's source tables with the landed rows."""
    database.publish_tables(
        _create_database(spark, args),
        Warehouse(spark, args.warehouse).snapshot().read,
        _select_sources(args),
    )


@register_command("warehouse", "connection", "--at-once")
def publish_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a database's report table with the rows of the stored report."""
    report_df = reporting.read_report(Warehouse(spark, args.warehouse))
    database.publish_report(_create_database(spark, args), report_df, args.at_once)


@register_command("connection", "--load-time", "--as-of")
def load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run 'load' against a database that holds both the source and warehouse tables."""
    database.load_database(
        _create_database(spark, args),
        args.load_time or utc_now(),
        args.as_of or utc_now().date(),
    )


@register_command("connection", "--output")
def read_database_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read a database's report table."""
    _write_or_show(_create_database(spark, args).read(CRAFTSMAN_REPORT), args)


@register_command("connection")
def erase_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete all rows from a database's warehouse tables. Source tables are preserved."""
    database.erase_database(_create_database(spark, args))


def _select_sources(args: argparse.Namespace) -> Sequence[Table]:
    return [table for table in SOURCES if not args.source or table.name in args.source]


def _resolve_as_of(warehouse: Warehouse, args: argparse.Namespace) -> date:
    return (
        args.as_of
        or reporting.get_report_as_of(warehouse.snapshot())
        or utc_now().date()
    )


def _create_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(spark, **json.loads(Path(args.connection).read_text()))


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="guildhall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for name in arguments:
            subparser.add_argument(name, **ARGUMENTS[name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("guildhall").setLevel(logging.INFO)
    try:
        args.run(start_session(), args)
    except (
        MissingTable,
        ConcurrentCommit,
        landing.DeliveryRefused,
        reporting.MixedAges,
        UnusedOption,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
