"""Incrementally update the mart from the ad and order streams."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from adledger.functions.tags import attributed_tag
from adledger.operators.by_date import reduce_by_date
from adledger.operators.frames import union_all
from adledger.plans.ads import cost_in_roubles, newest_rows
from adledger.plans.mart import build_mart_for_storage
from adledger.schemas import ADS, LONG, MART, ORDERS
from adledger.settings import DEFAULT_SETTINGS, Settings
from adledger.streaming import batches
from adledger.streaming.sales import (
    CUSTOMER_SALES,
    add_orders,
    aggregate_customer_sales,
)
from adledger.warehouse import Warehouse

LIVE_MART = replace(MART, name="live_mart")
LIVE_MART_ADS = replace(
    ADS, name="live_mart_ads", schema=ADS.content.add("row_id", LONG)
)
LIVE_MART_SALES = replace(CUSTOMER_SALES, name="live_mart_sales_by_customer")


def start_mart_stream(
    feed_rows: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``live_mart`` from all ads and orders received so far.

    A newer ad row can supersede an older row's metrics and tags, which a stream-stream join cannot
    express. Instead, both inputs are merged into tables and the affected date partitions are
    rebuilt from those. One query handles both inputs so that the mart has a single writer.
    """
    ads_table = warehouse.table(LIVE_MART_ADS)
    sales_table = warehouse.table(LIVE_MART_SALES)
    is_ad = col("source").isNotNull()
    # Orders without an attributed tag can never match an ad, so they need no running totals.
    has_tag = attributed_tag(settings).isNotNull()

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        new_ads = batch_df.filter(is_ad).withColumn(
            "cost_rub", cost_in_roubles(settings)
        )
        new_orders = batch_df.filter(~is_ad & has_tag).select(ORDERS.columns)
        dates = ads_table.as_arranged().merge(
            new_ads.select(LIVE_MART_ADS.columns), _merge_latest
        )
        dates |= add_orders(sales_table, new_orders, batch_number, settings)
        mart = build_mart_for_storage(
            ads_table.read(dates), aggregate_customer_sales(sales_table.read(dates))
        )
        warehouse.table(LIVE_MART).as_arranged().replace_dates(mart)

    return batches.start(
        union_all([feed_rows, orders]), warehouse, LIVE_MART.name, process_batch, every
    )


def _merge_latest(stored: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return reduce_by_date(stored.unionByName(rows), keys, newest_rows)
