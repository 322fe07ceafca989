"""Command-line interface. Each command is a function whose docstring is its help text."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from adledger import catalog, files
from adledger.feeds import FEEDS
from adledger.jobs import load, nightly, orders, refresh, repair, run_log, transfer
from adledger.jobs.corrections import correct_mart
from adledger.jobs.dashboard import Dashboard
from adledger.jobs.postgres_export import export_upserts
from adledger.schemas import DERIVED_TABLES, GOOGLE_RESPONSES, MART, ORDERS, RAW_TABLES
from adledger.session import tune_shuffle_partitions, start_session
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.sources.crm_export import read_export_files
from adledger.sources.database import Database
from adledger.sources.folder import FORMATS, DataFolder
from adledger.streaming.batches import await_queries
from adledger.streaming.google import start_google_responses_stream
from adledger.streaming.mart import start_mart_stream
from adledger.streaming.orders import start_latest_orders_stream
from adledger.streaming.revenue import start_trailing_revenue_stream
from adledger.streaming.sales import start_sales_stream
from adledger.warehouse import Warehouse

_TABLES = {spec.name: spec for spec in (*RAW_TABLES, *DERIVED_TABLES)}

# Commands that may shuffle the full history, mapped to their input directory argument.
_FULL_SCAN_INPUTS = {
    "backfill": "warehouse",
    "verify": "warehouse",
    "import-tables": "data",
    "export-report": "data",
    "query": "data",
}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--data": {"required": True, "help": "folder of input tables or landed reports"},
    "--format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "file format under --data",
    },
    "--config": {"help": "TOML file of business settings"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "day of the run; today in UTC by default",
    },
    "--since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day, as yyyy-mm-dd",
    },
    "--from": {
        "type": date.fromisoformat,
        "dest": "first",
        "help": "first date; all by default",
    },
    "--feed": {
        "choices": [feed.source for feed in FEEDS],
        "help": "load this feed alone",
    },
    "--files": {"required": True, "help": "CSV file or folder that the CRM exported"},
    "--replace": {
        "action": "store_true",
        "help": "drop stored orders that the export lacks",
    },
    "--to": {"required": True, "help": "folder to write"},
    "--output": {
        "help": "new folder for the whole result; without it the first rows are shown"
    },
    "--table": {"choices": _TABLES, "required": True},
    "--connection": {
        "required": True,
        "help": "TOML file with url, properties and connections",
    },
    "--into": {
        "dest": "connection",
        "help": "connection file of a database to load into",
    },
    "--every": {"help": "interval such as '5 minutes'; without it, catch up and stop"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "query argument",
    },
    "database": {"help": "catalog database to list the tables in"},
    "stream": {"choices": ("google", "orders", "sales", "mart", "revenue")},
    "query": {"help": "a name that the list command shows"},
}


class UsageError(Exception):
    """Raised when the command-line arguments are invalid."""


@dataclass
class _Call:
    """Parsed command arguments and the resources lazily initialized from them."""

    args: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        spark = start_session(f"adledger {self.args.command}")
        if input_arg := _FULL_SCAN_INPUTS.get(self.args.command):
            tune_shuffle_partitions(
                spark, files.total_size(spark, getattr(self.args, input_arg))
            )
        return spark

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @cached_property
    def data(self) -> DataFolder:
        return DataFolder(self.spark, self.args.data, self.args.format)

    @cached_property
    def settings(self) -> Settings:
        return (
            Settings.from_toml(self.args.config)
            if self.args.config
            else DEFAULT_SETTINGS
        )

    @cached_property
    def as_of(self) -> date:
        return self.args.as_of or datetime.now(UTC).date()

    @cached_property
    def database(self) -> Database | None:
        if self.args.connection is None:
            return None
        return Database(
            **tomllib.loads(Path(self.args.connection).read_text(encoding="utf-8"))
        )

    def orders(self) -> DataFrame:
        return self.warehouse.table(ORDERS).read()

    def raw_rows(self) -> tuple[DataFrame, DataFrame]:
        return self.warehouse.feed_rows(), self.orders()

    def deliver(self, result_df: DataFrame) -> None:
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            result_df.show(truncate=40)


_COMMANDS: dict[str, tuple[Callable[[_Call], int | None], Sequence[str]]] = {}


def _command(name: str, *options: str):
    def register(handler: Callable[[_Call], int | None]):
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_command("nightly", "--warehouse", "--data", "--format", "--as-of", "--config")
def _nightly(call: _Call) -> int:
    """Load every feed and refresh the mart."""
    results = nightly.run_nightly(
        call.warehouse, call.data, call.orders(), call.as_of, call.settings
    )
    return _report_load_results(call, results)


@_command(
    "load",
    "--warehouse",
    "--data",
    "--format",
    "--feed",
    "--into",
    "--as-of",
    "--config",
)
def _load(call: _Call) -> int:
    """Load missing dates from the landed reports into the raw ad tables."""
    feeds = [feed for feed in FEEDS if call.args.feed in (None, feed.source)]
    load_args = call.warehouse, call.data, call.as_of
    return _report_load_results(
        call, load.load_feeds(*load_args, call.settings, feeds, call.database)
    )


@_command("runs", "--warehouse", "--output")
def _runs(call: _Call) -> None:
    """Show the log of load runs, latest first, with the cause of each failure."""
    call.deliver(
        run_log.read_log(call.warehouse).orderBy(
            "run", "source", ascending=[False, True]
        )
    )


@_command("refresh", "--warehouse", "--as-of", "--config")
def _refresh(call: _Call) -> None:
    """Update the normalized ads, and refresh the sales and mart over the lookback window."""
    refresh.refresh_from_warehouse(
        call.warehouse, call.orders(), call.as_of, call.settings
    )


@_command("backfill", "--warehouse", "--config")
def _backfill(call: _Call) -> None:
    """Rebuild the derived tables for the whole history."""
    refresh.backfill(call.warehouse, *call.raw_rows(), call.settings)


@_command("repair", "--warehouse", "--since", "--config", "--output")
def _repair(call: _Call) -> None:
    """Rebuild every date that has received rows since the given day, and list the changes."""
    call.deliver(
        repair.repair(call.warehouse, *call.raw_rows(), call.args.since, call.settings)
    )


@_command("verify", "--warehouse", "--from", "--config")
def _verify(call: _Call) -> int:
    """List stale dates in the derived tables, and exit with 1 if there are any."""
    stale_df = repair.find_stale_dates(
        call.warehouse, *call.raw_rows(), call.args.first, call.settings
    )
    stale_rows = stale_df.orderBy("date", "table_name").collect()
    for table, day in stale_rows:
        print(f"{day or 'no date'}: {table} is out of date")
    return int(bool(stale_rows))


@_command(
    "stream", "stream", "--warehouse", "--data", "--format", "--every", "--config"
)
def _stream(call: _Call) -> None:
    """Stream incoming files into a live table."""
    data = call.data
    warehouse = call.warehouse
    interval = call.args.every
    match call.args.stream:
        case "google":
            queries = [
                start_google_responses_stream(
                    data.follow(GOOGLE_RESPONSES), warehouse, interval
                )
            ]
        case "orders":
            queries = [
                start_latest_orders_stream(data.follow(ORDERS), warehouse, interval)
            ]
        case "sales":
            queries = [
                start_sales_stream(
                    data.follow(ORDERS), warehouse, call.settings, interval
                )
            ]
        case "mart":
            input_streams = (data.follow_feeds(), data.follow(ORDERS))
            queries = [
                start_mart_stream(*input_streams, warehouse, call.settings, interval)
            ]
        case "revenue":
            queries = start_trailing_revenue_stream(
                data.follow(ORDERS), warehouse, every=interval
            )
    await_queries(queries)


@_command("import-tables", "--warehouse", "--data", "--format")
def _import_tables(call: _Call) -> None:
    """Copy the four raw tables from a data folder into the warehouse."""
    transfer.import_tables(call.warehouse, call.data)


@_command("import-orders", "--warehouse", "--files", "--as-of", "--replace")
def _import_orders(call: _Call) -> None:
    """Import a full CRM export, overwriting the order dates it covers."""
    export_df = read_export_files(call.spark, call.args.files)
    try:
        orders.import_orders(call.warehouse, export_df, call.as_of, call.args.replace)
    except orders.IncompleteExportError as error:
        raise UsageError(
            f"{error}; use correct-orders, or --replace to drop them"
        ) from error


@_command("correct-orders", "--warehouse", "--files", "--as-of", "--output")
def _correct_orders(call: _Call) -> None:
    """Upsert a partial CRM export by order ID, and list the applied orders."""
    export_df = read_export_files(call.spark, call.args.files)
    call.deliver(orders.apply_corrections(call.warehouse, export_df, call.as_of))


@_command("correct-mart", "--warehouse", "--files", "--as-of", "--config", "--output")
def _correct_mart(call: _Call) -> None:
    """Upsert a partial CRM export, propagate it to the sales and mart, and list the changes."""
    export_df = read_export_files(call.spark, call.args.files)
    call.deliver(correct_mart(call.warehouse, export_df, call.as_of, call.settings))


@_command("pull", "--warehouse", "--connection", "--table")
def _pull(call: _Call) -> None:
    """Copy a table from a relational database into the warehouse."""
    transfer.pull_table(call.warehouse, call.database, _TABLES[call.args.table])


@_command("push", "--warehouse", "--connection", "--table", "--from")
def _push(call: _Call) -> None:
    """Upsert a warehouse table into a relational database, creating the target if needed."""
    transfer.push_table(
        call.warehouse, call.database, _TABLES[call.args.table], call.args.first
    )


@_command("export-csv", "--data", "--format", "--to")
def _export_csv(call: _Call) -> None:
    """Write the four raw tables of a data folder or warehouse as CSV."""
    transfer.export_csv(call.data, call.args.to)


@_command("export-report", "--data", "--format", "--to", "--config")
def _export_report(call: _Call) -> None:
    """Write the combined ad report in date order."""
    transfer.export_ad_report(call.data.ads(call.settings), call.args.to)


@_command("export-dashboard", "--warehouse", "--to")
def _export_dashboard(call: _Call) -> None:
    """Refresh a dashboard's fact, campaign and calendar tables from the mart."""
    Dashboard(call.spark, call.args.to).publish(call.warehouse.table(MART).read())


@_command(
    "export-postgres",
    "--warehouse",
    "--data",
    "--format",
    "--to",
    "--as-of",
    "--config",
)
def _export_postgres(call: _Call) -> None:
    """Export data files and psql upsert scripts for dates missing from the raw ad tables."""
    warehouse_args = call.warehouse, call.warehouse.feed_rows()
    summary_df = export_upserts(
        *warehouse_args, call.data, call.args.to, call.as_of, call.settings
    )
    for row in summary_df.collect():
        print(
            f"{row.source}: {row.rows_staged} rows, {row.rows_without_key} set aside without key"
        )


@_command("publish", "database", "--warehouse")
def _publish(call: _Call) -> None:
    """Create any missing tables and register all tables in the Spark catalog."""
    call.warehouse.publish(call.args.database)


@_command("list")
def _list(_call: _Call) -> None:
    """Show the named queries."""
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:30}{inspect.getdoc(query).splitlines()[0]}")


@_command("query", "query", "--data", "--set", "--config", "--output")
def _query(call: _Call) -> None:
    """Run a named query over a data folder or a warehouse."""
    query = catalog.get_all_queries().get(call.args.query)
    if query is None:
        raise UsageError(f"no query is named {call.args.query}; see the list command")
    arguments = _parse_query_arguments(query, call.args.set, call.settings)
    call.deliver(query(call.spark, call.args.data, **arguments))


def _parse_query_arguments(
    query: catalog.Query, assignments: Sequence[str], settings: Settings
) -> dict:
    """Parse ``name=value`` assignments using the query's parameter type annotations."""
    parameters = inspect.signature(query).parameters
    parsers = {date: date.fromisoformat, int: int, float: float}
    param_parsers = {
        n: parsers[p.annotation]
        for n, p in parameters.items()
        if p.annotation in parsers
    }
    arguments = {"settings": settings} if "settings" in parameters else {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in param_parsers:
            raise UsageError(
                f"{query.__name__} takes {', '.join(param_parsers) or 'no arguments'}"
            )
        try:
            arguments[name] = param_parsers[name](raw_value)
        except ValueError as error:
            raise UsageError(f"{name}: {error}") from error
    return arguments


def _report_load_results(call: _Call, results: Sequence[load.Load]) -> int:
    """Print and log the load results, returning 1 on any failure so a scheduler can detect it."""
    for result in results:
        date_range = f"{result.start_date} to {result.end_date}"
        print(
            f"{result.feed.source}: {result.status}, {result.rows_loaded} rows for {date_range}"
        )
        if result.message:
            print(f"  {result.message}")
        for directory in result.leftovers:
            print(f"  left by an earlier run, safe to remove: {directory}")
    run_log.log_run(call.warehouse, results)
    return int(any(result.error is not None for result in results))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="adledger")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adledger").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        return handler(_Call(args)) or 0
    except UsageError as error:
        parser.error(str(error))
