"""Find and rebuild date partitions left stale by the incremental refresh."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from adledger.functions.dates import arrived_before, is_in_dates
from adledger.operators.frames import cached, union_all
from adledger.operators.merge import checksum, find_mismatched_groups
from adledger.plans.ads import normalize_for_storage, with_checksum
from adledger.plans.mart import build_mart, mart_changes
from adledger.plans.sales import daily_sales
from adledger.schemas import ADS, MART, SALES
from adledger.scratch import materialize
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.sinks.table import Dates, distinct_dates
from adledger.warehouse import Warehouse


def repair(
    warehouse: Warehouse,
    feed_rows: DataFrame,
    orders: DataFrame,
    arrived_since: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild every date that has received raw rows since ``arrived_since`` or has lost an order.

    Dates are rebuilt regardless of age, unless they precede ``settings.archived_before``.

    Returns:
        The inserted or updated mart rows, as reported by :func:`mart_changes`.
    """
    ads, sales, mart = map(warehouse.table, (ADS, SALES, MART))
    ad_dates = distinct_dates(
        feed_rows.filter(~arrived_before("loaded_at", arrived_since))
    )
    order_dates = _find_changed_order_dates(orders, sales.read(), arrived_since)
    ad_dates, order_dates = (
        set(filter(settings.is_live, d)) for d in (ad_dates, order_dates)
    )

    late_feed_rows = feed_rows.filter(is_in_dates("date", ad_dates))
    ads.write_arranged(normalize_for_storage(late_feed_rows, settings))
    late_orders = orders.filter(is_in_dates("order_date", order_dates))
    new_sales = materialize(daily_sales(late_orders, settings), "sales")

    dates = ad_dates | order_dates
    unchanged_sales = sales.read(ad_dates - order_dates)
    with cached(
        build_mart(ads.read(dates), new_sales.unionByName(unchanged_sales))
    ) as new_mart:
        changes = materialize(mart_changes(mart.read(dates), new_mart), "mart-changes")
        mart.replace_dates(
            new_mart.filter(is_in_dates("date", distinct_dates(changes)))
        )
    # Write sales last: the old sales are the only way to detect that a date has lost an order,
    # and a retry after a partial failure must find the same dates.
    sales.rewrite(order_dates, new_sales)
    return changes


def find_stale_dates(
    warehouse: Warehouse,
    feed_rows: DataFrame,
    orders: DataFrame,
    since: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each ``table_name`` and ``date`` where a derived table does not match its inputs.

    Detects missing, extra, duplicate and outdated rows. Nothing is written.
    """
    date_filter = settings.live("date") & (
        lit(True) if since is None else col("date") >= since
    )
    ads, sales, mart = (
        warehouse.table(spec).read().filter(date_filter) for spec in (ADS, SALES, MART)
    )

    def find_mismatched_dates(
        stored_df: DataFrame, expected_df: DataFrame
    ) -> DataFrame:
        checksummed_dfs = (
            df.withColumn("checksum", checksum(*stored_df.columns))
            for df in (stored_df, expected_df)
        )
        return find_mismatched_groups(*checksummed_dfs, "date", "checksum")

    raw_ads = with_checksum(feed_rows.filter(date_filter), settings)
    stale_by_table = {
        ADS: find_mismatched_groups(ads, raw_ads, "date", "raw_checksum"),
        SALES: find_mismatched_dates(
            sales, daily_sales(orders, settings).filter(date_filter)
        ),
        MART: find_mismatched_dates(mart, build_mart(ads, sales)),
    }
    return union_all(
        dates.select(lit(spec.name).alias("table_name"), "date")
        for spec, dates in stale_by_table.items()
    )


def _find_changed_order_dates(
    orders: DataFrame, sales: DataFrame, arrived_since: date
) -> Dates:
    """Return dates that have late-arriving orders or had an order moved out by a correction."""
    is_late = ~arrived_before("received_at", arrived_since)
    # Both aggregates collect only one row per date to the driver.
    daily_stats = (
        orders.groupBy("order_date")
        .agg(F.count("order_id"), bool_or(is_late))
        .collect()
    )
    stored_counts = dict(sales.groupBy("date").sum("orders").collect())
    current_counts = {day: count for day, count, _ in daily_stats}
    dates_with_removals = {
        day
        for day, count in stored_counts.items()
        if current_counts.get(day, -1) < count
    }
    return dates_with_removals | {day for day, _, has_late in daily_stats if has_late}
