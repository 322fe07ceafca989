"""Return on ad spend (ROAS) per paid channel and tag. Unlike the mart, these count each order once."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from adledger.feeds import feed_channel
from adledger.functions.dates import month_start
from adledger.functions.money import safe_divide, sum_or_zero
from adledger.functions.tags import is_paid
from adledger.operators.frames import union_all
from adledger.operators.series import calendar_window
from adledger.plans.ads import ad_sums, drop_null_dates
from adledger.plans.sales import (
    JOIN_KEY,
    TAG_PAIR,
    is_matchable,
    sales_measures,
    tag_calendar,
    attribute_orders,
)
from adledger.schemas import METRIC_SUM, MONEY_SUM
from adledger.settings import DEFAULT_SETTINGS, Settings


def aggregate_channel_months(ads: DataFrame) -> DataFrame:
    """Sum ad measures per month and channel. The channel comes from the ad's feed, not its tags."""
    return (
        drop_null_dates(ads)
        .groupBy(month_start("date").alias("month"), feed_channel().alias("channel"))
        .agg(*ad_sums("impressions", "clicks", "conversions", "cost_rub"))
    )


def monthly_funnel(
    ads: DataFrame, orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return funnel metrics, from impressions to revenue and ROAS, per month and paid channel."""
    sales = (
        drop_null_dates(orders, "order_date")
        .filter(is_paid(settings))
        .groupBy(
            month_start("order_date").alias("month"), col("utm_source").alias("channel")
        )
        .agg(*sales_measures())
        .select("month", "channel", "orders", "customers", "revenue")
    )
    funnel = (
        aggregate_channel_months(ads)
        .join(sales, ["month", "channel"], "full")
        .fillna(0)
    )
    return funnel.withColumns(
        {
            "roas": safe_divide("revenue", "cost_rub"),
            "romi": safe_divide(col("revenue") - col("cost_rub"), "cost_rub"),
            "cost_per_order": safe_divide("cost_rub", "orders"),
        }
    )


def trailing_roas(
    ads: DataFrame,
    orders: DataFrame,
    start: date,
    end: date,
    window_sizes: tuple[int, ...] = (7, 28),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return cost, revenue and ROAS over trailing N-day windows for each paid channel and tag.

    Every pair has a row for every date from ``start`` to ``end``, including dates without data.
    """
    lookback_start = start - timedelta(days=max(window_sizes) - 1)
    daily = (
        union_all(
            [
                tag_calendar(ads.sparkSession, start, end, settings),
                ads.select(*JOIN_KEY, "cost_rub"),
                attribute_orders(orders, settings).select(
                    *JOIN_KEY, "order_amount_rub"
                ),
            ]
        )
        .filter(is_matchable(settings) & col("date").between(lookback_start, end))
        .groupBy(*JOIN_KEY)
        .agg(
            sum_or_zero("cost_rub", METRIC_SUM).alias("cost"),
            sum_or_zero("order_amount_rub", MONEY_SUM).alias("revenue"),
        )
    )
    metric_columns = []
    for window_days in window_sizes:
        trailing_window = calendar_window(TAG_PAIR, 1 - window_days, 0)
        cost = F.sum("cost").over(trailing_window).cast(METRIC_SUM)
        revenue = F.sum("revenue").over(trailing_window).cast(MONEY_SUM)
        metric_columns += [
            cost.alias(f"cost_{window_days}d"),
            revenue.alias(f"revenue_{window_days}d"),
            safe_divide(revenue, cost).alias(f"roas_{window_days}d"),
        ]
    return daily.select(*JOIN_KEY, *metric_columns).filter(col("date") >= start)
