"""Audits of revenue that is missing from the mart or double counted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from adledger.functions.dates import arrival_delay, month_start
from adledger.functions.money import sum_or_zero
from adledger.functions.tags import is_paid
from adledger.operators.frames import union_all
from adledger.plans.ads import drop_null_dates
from adledger.plans.sales import (
    JOIN_KEY,
    is_matchable,
    get_latest_orders,
    attribute_orders,
)
from adledger.schemas import LONG, MONEY_SUM
from adledger.settings import DEFAULT_SETTINGS, Settings


def reconcile(
    ads: DataFrame, orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Total all order rows and revenue by month, channel and first mart exclusion reason, if any."""
    ad_keys = ads.filter(is_matchable(settings)).select(
        *JOIN_KEY, lit(True).alias("advertised")
    )
    outcome = (
        when(isnull("date"), "no_date")
        .when(~is_paid(settings), "unpaid")
        .when(isnull("utm_campaign"), "no_rule")
        .when(isnull("advertised"), "no_ad")
        .otherwise("in_mart")
    )
    return (
        attribute_orders(orders, settings)
        .groupBy(*JOIN_KEY)
        .agg(count("*").alias("rows"), F.sum("order_amount_rub").alias("amount"))
        .join(ad_keys.distinct(), list(JOIN_KEY), "left")
        .groupBy(
            month_start("date").alias("month"), "utm_source", outcome.alias("outcome")
        )
        .agg(
            F.sum("rows").alias("order_rows"),
            sum_or_zero("amount", MONEY_SUM).alias("revenue"),
        )
    )


def summarize_late_arrivals(
    orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize orders that arrived after their date left the refresh window, by month and channel.

    ``days_for_99`` is the exact 99th percentile of arrival delay. It is computed from a histogram
    of delays in days to avoid sorting individual orders.
    """
    group_keys = ["month", "utm_source"]
    delay = col("delay")
    group_window = Window.partitionBy(*group_keys)
    histogram = (
        drop_null_dates(orders, "order_date")
        .groupBy(
            month_start("order_date").alias("month"),
            "utm_source",
            arrival_delay("received_at", "order_date").alias("delay"),
        )
        .agg(count("*").alias("rows"), F.sum("order_amount_rub").alias("amount"))
        .withColumn("arrived", F.sum("rows").over(group_window.orderBy(delay)))
        .withColumn("total", F.sum("rows").over(group_window))
    )
    is_late = delay > settings.refresh_days
    return histogram.groupBy(*group_keys).agg(
        F.sum("rows").alias("order_rows"),
        sum_or_zero("amount", MONEY_SUM).alias("revenue"),
        sum_or_zero(when(is_late, col("rows")), LONG).alias("late_rows"),
        sum_or_zero(when(is_late, col("amount")), MONEY_SUM).alias("late_revenue"),
        F.min(when(col("arrived") * 100 >= col("total") * 99, delay)).alias(
            "days_for_99"
        ),
        F.max(delay).alias("max_delay"),
    )


def summarize_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Compare order counts and revenue before and after deduplication, by month and channel.

    Sales totals include every row, so duplicates and corrections add to the rows they should
    replace. The ``net`` metrics use only the latest row per order, plus all rows with a null id.
    """
    is_stored = col("stored")
    is_net = col("net")
    amount = col("order_amount_rub")
    flagged_orders = union_all(
        [
            orders.withColumns({"stored": lit(True), "net": isnull("order_id")}),
            get_latest_orders(orders).withColumn("net", lit(True)),
        ]
    )
    monthly_totals = flagged_orders.groupBy(
        month_start("order_date").alias("month"), "utm_source"
    ).agg(
        count_if(is_stored).alias("order_rows"),
        sum_or_zero(when(is_stored, amount), MONEY_SUM).alias("revenue"),
        count_if(is_net).alias("net_orders"),
        sum_or_zero(when(is_net, amount), MONEY_SUM).alias("net_revenue"),
    )
    overstated_revenue = col("revenue") - col("net_revenue")
    return monthly_totals.withColumn(
        "overstated_revenue", overstated_revenue.cast(MONEY_SUM)
    )
