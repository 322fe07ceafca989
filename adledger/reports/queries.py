"""Dashboard reports computed from a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adledger.feeds import DOLLAR_FEEDS
from adledger.reports import (
    campaigns,
    categories,
    changes,
    channels,
    feed_detail,
    timelines,
)
from adledger.schemas import USD_RATES
from adledger.settings import (
    AS_OF,
    DEFAULT_SETTINGS,
    HISTORY_START,
    LAST_FULL_DAY,
    Settings,
)
from adledger.sources.folder import DataFolder


def campaign_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly CTR, CPC, conversion rate and cost per conversion for each campaign."""
    return campaigns.monthly_kpis(DataFolder(spark, data_dir).ads(settings))


def spend_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up spend and traffic with subtotals by source, campaign and ad group."""
    return campaigns.compute_subtotals(DataFolder(spark, data_dir).ads(settings))


def campaign_week_over_week(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each campaign's weekly spend and conversions with the previous week."""
    return campaigns.week_over_week(DataFolder(spark, data_dir).ads(settings))


def top_campaigns(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 10,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the top campaigns by conversions per month and source, with their share of spend."""
    return campaigns.leaders(DataFolder(spark, data_dir).ads(settings), top_n)


def campaign_date_grid(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return a dense weekly grid for every ad group, filling inactive weeks with zeros."""
    return campaigns.weekly_grid(DataFolder(spark, data_dir).ads(settings), start, end)


def budget_pacing(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LAST_FULL_DAY,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Project each campaign's month-end spend and compare it with the previous month."""
    return changes.compute_pacing(DataFolder(spark, data_dir).ads(settings), as_of)


def conversion_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly conversion changes per source by spend, price, CTR and conversion rate."""
    return changes.decompose_conversion_changes(DataFolder(spark, data_dir).ads())


def channel_funnel_return(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the monthly impression-to-revenue funnel for each paid channel."""
    data = DataFolder(spark, data_dir)
    return channels.monthly_funnel(data.ads(settings), data.orders(), settings)


def rolling_tag_roas(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute rolling 7-day and 28-day return on ad spend per paid channel and campaign tag."""
    data = DataFolder(spark, data_dir)
    return channels.trailing_roas(
        data.ads(settings), data.orders(), start, end, settings=settings
    )


def device_placement_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly spend and performance by device or placement."""
    return feed_detail.slot_mix(DataFolder(spark, data_dir).feed_rows(), settings)


def spend_at_daily_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare USD spend converted at each day's effective exchange rate and at the fixed rate."""
    data = DataFolder(spark, data_dir)
    feed_rows = data.feed_rows(DOLLAR_FEEDS)
    rates = data.read(USD_RATES)
    return feed_detail.spend_at_daily_rates(feed_rows, rates, settings)


def tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each ad group's UTM tags."""
    return timelines.tag_periods(DataFolder(spark, data_dir).ads())


def ad_group_flights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each ad group's flights (consecutive delivery days) and the gaps between them."""
    return timelines.find_flights(DataFolder(spark, data_dir).ads(settings))


def category_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly sales, refunds, order value and paid-channel share per product category."""
    return categories.monthly_sales(DataFolder(spark, data_dir).orders(), settings)
