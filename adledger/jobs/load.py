"""Incremental loads from landed platform reports into the raw ad tables.

There is no separate load state. A feed's watermark is the latest date in its own table, so an
interrupted load is picked up by the next run.

The raw tables are stored in the warehouse, or in a relational database if one is provided.
Malformed rows are always quarantined in the warehouse.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from adledger.feeds import FEEDS, Feed
from adledger.jobs.targets import DatabaseTarget, WarehouseTarget
from adledger.operators.frames import create_small_dataframe
from adledger.schemas import DATE, LONG, STRING, schema
from adledger.session import map_concurrently
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.sources import reports
from adledger.sources.database import Database
from adledger.sources.folder import DataFolder
from adledger.warehouse import Warehouse

_log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = schema(
    source=STRING,
    start_date=DATE,
    end_date=DATE,
    rows_loaded=LONG,
    rows_malformed=LONG,
    rows_after=LONG,
    last_date=DATE,
    status=STRING,
)


@dataclass
class Load:
    """The outcome of one feed's load. Fields for steps that did not run keep their defaults."""

    feed: Feed
    end_date: date
    start_date: date | None = None
    rows_malformed: int | None = None
    rows_loaded: int = 0
    cost_loaded: Decimal = Decimal(0)
    leftovers: Sequence[str] = ()
    error: Exception | None = None

    @property
    def status(self) -> str:
        return "OK" if self.error is None else "ERROR"

    @property
    def message(self) -> str | None:
        """The error message, without the stack trace included in Spark errors."""
        if self.error is None:
            return None
        cause = str(self.error).partition("\n\tat ")[0]
        return f"{type(self.error).__name__}: {' '.join(cause.split())}"


def load_feed(
    warehouse: Warehouse,
    landing: DataFolder,
    feed: Feed,
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
    database: Database | None = None,
) -> Load:
    """Load one feed's missing days through ``as_of``. A failure raises and changes no rows."""
    result = Load(feed, end_date=as_of)
    _run_load(result, warehouse, landing, settings, database)
    return result


def load_feeds(
    warehouse: Warehouse,
    landing: DataFolder,
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
    feeds: Sequence[Feed] = FEEDS,
    database: Database | None = None,
) -> list[Load]:
    """Load feeds concurrently, each from its own watermark. One failure does not stop the rest."""

    def try_load(feed: Feed) -> Load:
        result = Load(feed, end_date=as_of)
        try:
            _run_load(result, warehouse, landing, settings, database)
        except Exception as error:
            _log.exception("%s: the load failed", feed.source)
            result.error = error
        return result

    return map_concurrently(warehouse.spark, try_load, feeds)


def raise_failures(results: Sequence[Load]) -> None:
    """Raise the errors of any failed loads as an ``ExceptionGroup``."""
    if failed := [result for result in results if result.error is not None]:
        sources = ", ".join(result.feed.source for result in failed)
        raise ExceptionGroup(
            f"could not load {sources}", [result.error for result in failed]
        )


def summarize_loads(warehouse: Warehouse, results: Sequence[Load]) -> DataFrame:
    """Return one row per load, with its warehouse table's current row count and latest date."""
    rows = (
        (
            result.feed.source,
            result.start_date,
            result.end_date,
            result.rows_loaded,
            result.rows_malformed,
        )
        + (*stats, result.status)
        for result, stats in zip(
            results, get_table_stats(warehouse, results), strict=True
        )
    )
    return create_small_dataframe(warehouse.spark, rows, _SUMMARY_SCHEMA)


def get_table_stats(warehouse: Warehouse, results: Sequence[Load]) -> list[tuple]:
    """Return the row count and latest date of each load's table.

    Both are ``None`` if the load failed and its table is unreadable.
    """

    def get_stats(result: Load) -> tuple[int | None, date | None]:
        table = warehouse.table(result.feed.table)
        try:
            return table.read().count(), table.last_date()
        except Exception:
            if result.error is None:
                raise
            return None, None

    return map_concurrently(warehouse.spark, get_stats, results)


def read_pending_batch(
    warehouse: Warehouse,
    landing: DataFolder,
    feed: Feed,
    start: date,
    end: date,
    settings: Settings,
) -> tuple[DataFrame, int]:
    """Return a feed's latest rows for a date range and the number of malformed rows quarantined.

    Raises:
        ValueError: If any landed file is missing a column. Raised before anything is written.
    """
    landed_df = landing.read_checked(feed.report)
    malformed_count = warehouse.set_aside(
        reports.get_malformed_rows(feed, landed_df), feed.report.name
    )
    latest_df = reports.get_latest_report_rows(
        reports.parse_valid_rows(feed, landed_df, settings, start, end)
    )
    return reports.to_raw_table_rows(feed, latest_df), malformed_count


def _run_load(
    result: Load,
    warehouse: Warehouse,
    landing: DataFolder,
    settings: Settings,
    database: Database | None,
) -> None:
    feed, end = result.feed, result.end_date
    target = (
        DatabaseTarget(warehouse, database, end)
        if database
        else WarehouseTarget(warehouse)
    )
    start = result.start_date = settings.load_start(target.last_date(feed.table), end)
    result.leftovers = warehouse.table(feed.table).leftovers()
    batch, result.rows_malformed = read_pending_batch(
        warehouse, landing, feed, start, end, settings
    )
    result.rows_loaded, result.cost_loaded = target.load(feed, batch, start)
    _log.info(
        "%s: loaded %d rows from %s to %s", feed.source, result.rows_loaded, start, end
    )
