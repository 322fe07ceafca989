"""Aggregation of CRM orders into daily sales per channel and campaign tag."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    struct,
)

from adledger.functions.tags import attributed_tag, is_paid
from adledger.operators.series import date_spine
from adledger.schemas import MONEY_SUM, ORDER_FIELDS, SALES
from adledger.settings import DEFAULT_SETTINGS, Settings

# Join key between ads and sales. The medium does not have to match.
TAG_PAIR = ("utm_source", "utm_campaign")
JOIN_KEY = ("date", *TAG_PAIR)

# Prefer the latest ``received_at``; the other columns break ties, so input order never matters.
ORDER_PRECEDENCE = (
    "received_at",
    *(name for name in ORDER_FIELDS if name != "order_id"),
)


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders to the latest version per ``order_id``, dropping rows with a null ID."""
    latest = F.max(struct(*ORDER_PRECEDENCE)).alias("latest")
    grouped = orders.dropna(subset="order_id").groupBy("order_id")
    return grouped.agg(latest).select("order_id", "latest.*")


def attribute_orders(
    orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Set ``utm_campaign`` to the attributed tag and rename ``order_date`` to ``date``, as in ads."""
    attributed = orders.withColumn("utm_campaign", attributed_tag(settings))
    return attributed.withColumnRenamed("order_date", "date")


def is_matchable(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Check whether a row could match an attributed order: it needs a date, paid channel and rule tag."""
    has_rule_tag = col("utm_campaign").isNotNull() & col("utm_campaign").isin(
        *settings.tags
    )
    return col("date").isNotNull() & is_paid(settings) & has_rule_tag


def order_sums() -> list[Column]:
    """Return aggregate expressions for ``orders`` (count of non-null IDs) and ``revenue``."""
    return [
        count("order_id").alias("orders"),
        F.sum("order_amount_rub").cast(MONEY_SUM).alias("revenue"),
    ]


def sales_measures() -> list[Column]:
    """Return aggregate expressions for ``orders``, ``revenue`` and exact distinct ``customers``."""
    return [*order_sums(), count_distinct("customer_id").alias("customers")]


def daily_sales(orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Aggregate orders by date, channel, medium and attributed tag."""
    return attribute_orders(orders, settings).groupBy(*SALES.key).agg(*sales_measures())


def tag_revenue(orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return ``order_rows`` and ``revenue`` per date and tag pair for orders that can match an ad.

    The result size is bounded by the date range and the settings, not by the number of orders.
    """
    return (
        attribute_orders(orders, settings)
        .dropna(subset=JOIN_KEY)
        .groupBy(*JOIN_KEY)
        .agg(count("*").alias("order_rows"), F.sum("order_amount_rub").alias("revenue"))
    )


def tag_calendar(
    spark: SparkSession, start: date, end: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every combination of paid channel, rule tag and date from ``start`` to ``end``."""
    return (
        date_spine(spark, start, end)
        .withColumn("utm_source", explode(lit(list(settings.paid_channels))))
        .withColumn("utm_campaign", explode(lit(list(settings.tags))))
    )


def sales_by_raw_tag(
    orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate daily sales per raw order tag, attributing each group by its first order.

    A raw tag identifies only the channel, so this attributes all of a channel's daily sales to one
    campaign. It exists to explain figures that were produced that way.
    """
    first_order = F.min(
        struct(
            isnull("order_id"),
            "order_id",
            isnull("product_category"),
            "product_category",
        )
    )
    keys = ("date", "utm_source", "utm_medium", "raw_campaign")
    return (
        orders.withColumnsRenamed(
            {"order_date": "date", "utm_campaign": "raw_campaign"}
        )
        .groupBy(*keys)
        .agg(
            *sales_measures(), first_order["product_category"].alias("product_category")
        )
        .withColumn("utm_campaign", attributed_tag(settings))
        .select(*keys, "utm_campaign", "orders", "revenue", "customers")
    )
