"""Refresh and backfill the derived ads, sales and mart tables.

Each step is idempotent and reads only raw rows and the stored output of upstream steps, so a job
that fails between table writes can safely be rerun.
"""

from datetime import date
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adledger.functions.dates import is_in_dates
from adledger.jobs.changes import unsettled_ad_dates
from adledger.operators.frames import cached
from adledger.operators.merge import find_mismatched_groups
from adledger.plans.ads import normalize, normalize_for_storage, with_checksum
from adledger.plans.mart import build_mart, build_mart_for_storage
from adledger.plans.sales import daily_sales
from adledger.schemas import ADS, DERIVED_TABLES, MART, SALES
from adledger.session import map_concurrently
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.sinks.table import DatePartitionedTable, Dates, distinct_dates
from adledger.warehouse import Warehouse


def refresh_ads(
    warehouse: Warehouse,
    feed_rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates | None = None,
) -> None:
    """Upsert the normalized ads from all raw rows, or from all raw rows for the given ``dates``.

    Changes are detected with a scan that compares each date's raw and stored checksums. Only dates
    that differ, because a row or the exchange rate changed, are shuffled and written.
    """
    table = warehouse.table(ADS)
    checksummed_df = with_checksum(feed_rows, settings)
    table.create()
    if not table.dates():
        table.write_arranged(normalize_for_storage(feed_rows, settings))
        return
    if changed_dates := distinct_dates(
        find_mismatched_groups(
            table.read(dates), checksummed_df, "date", "raw_checksum"
        )
    ):
        with cached(
            normalize(
                checksummed_df.filter(is_in_dates("date", changed_dates)), settings
            )
        ) as ads:
            table.merge(ads)


def refresh_sales(
    warehouse: Warehouse,
    orders: DataFrame,
    since: date | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Upsert the daily sales from ``since`` onwards, or for all dates if it is ``None``."""
    if since is not None:
        orders = orders.filter(col("order_date") >= since)
    with cached(daily_sales(orders, settings)) as sales:
        warehouse.table(SALES).merge(sales)


def refresh_mart(warehouse: Warehouse, since: date) -> None:
    """Upsert the mart from ``since`` onwards, using the stored ads and sales."""
    recent_dates = warehouse.table(ADS).dates_since(since)
    with cached(_build_mart_from_tables(warehouse, recent_dates)) as mart:
        warehouse.table(MART).merge(mart)


def refresh(
    warehouse: Warehouse,
    feed_rows: DataFrame,
    orders: DataFrame,
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
    ad_dates: Dates | None = None,
) -> None:
    """Refresh ads over the full history, then sales and the mart over the lookback window.

    Nothing is deleted. Older sales and mart rows are left unchanged even if they have
    late-arriving data; the repair job handles those. If ``feed_rows`` covers only some dates,
    pass them as ``ad_dates`` to avoid reading the other ads partitions.
    """
    since = settings.refresh_start(as_of)
    warehouse.create(DERIVED_TABLES)
    refresh_ads(warehouse, feed_rows, settings, ad_dates)
    refresh_sales(warehouse, orders, since, settings)
    refresh_mart(warehouse, since)


def refresh_from_warehouse(
    warehouse: Warehouse,
    orders: DataFrame,
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Run :func:`refresh` on the warehouse's own raw ad tables.

    Only partitions whose files have changed are read, regardless of age. The cost therefore scales
    with the data loaded since the last run rather than with the full history.
    """
    if not warehouse.table(ADS).dates():
        refresh(warehouse, warehouse.feed_rows(), orders, as_of, settings)
        return
    with unsettled_ad_dates(warehouse, settings) as dates:
        refresh(warehouse, warehouse.feed_rows(dates), orders, as_of, settings, dates)


def backfill(
    warehouse: Warehouse,
    feed_rows: DataFrame,
    orders: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Rebuild all three tables from the raw rows for every non-archived date.

    Partitions are overwritten rather than merged by key. This removes sales under tags that the
    rules no longer produce, and clears dates that no longer have any raw rows.
    """
    ads, sales, mart = map(warehouse.table, DERIVED_TABLES)
    is_live = settings.live("date")

    def get_live_dates(table: DatePartitionedTable) -> Dates:
        return set(filter(settings.is_live, table.dates()))

    def rebuild_ads() -> None:
        existing_dates = get_live_dates(ads)
        ads.write_arranged(normalize_for_storage(feed_rows.filter(is_live), settings))
        if existing_dates:
            ads.clear(existing_dates - distinct_dates(feed_rows))

    def rebuild_sales() -> None:
        sales.rewrite(
            get_live_dates(sales), daily_sales(orders, settings).filter(is_live)
        )

    warehouse.create(DERIVED_TABLES)
    map_concurrently(warehouse.spark, call, [rebuild_ads, rebuild_sales])
    new_mart = build_mart_for_storage(ads.read().filter(is_live), sales.read())
    mart.as_arranged().rewrite(get_live_dates(mart), new_mart)


def _build_mart_from_tables(warehouse: Warehouse, dates: Dates) -> DataFrame:
    return build_mart(
        warehouse.table(ADS).read(dates), warehouse.table(SALES).read(dates)
    )
