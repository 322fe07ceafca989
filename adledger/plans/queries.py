"""Queries that compute the derived tables directly from a data folder, without a warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adledger.plans.ads import aggregate_campaign_days
from adledger.plans.mart import (
    SALES_MEASURES,
    join_ads_to_sales,
    build_mart,
    mart_joined_first,
)
from adledger.plans.sales import JOIN_KEY, TAG_PAIR, daily_sales, sales_by_raw_tag
from adledger.schemas import AD_GROUP_KEY
from adledger.scratch import materialize
from adledger.settings import DEFAULT_SETTINGS, LAST_FULL_DAY, Settings
from adledger.sources.folder import DataFolder


def daily_mart(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LAST_FULL_DAY,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return spend, traffic and sales per day, source and campaign for the refresh window."""
    return build_mart(
        *_recent_ads_and_sales(DataFolder(spark, data_dir), as_of, settings)
    )


def mart_by_crm_measures(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LAST_FULL_DAY,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the join-first mart for the refresh window, for comparison with :func:`daily_mart`."""
    return mart_joined_first(
        *_recent_ads_and_sales(DataFolder(spark, data_dir), as_of, settings)
    )


def join_ads_crm(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join daily ad group rows to sales by date and UTM tags, for drill-down analysis."""
    folder = DataFolder(spark, data_dir)
    # Materialize the sales so Spark knows they are small; otherwise the join shuffles all ads.
    sales = materialize(
        daily_sales(folder.orders(), settings).dropna(subset=JOIN_KEY), "sales"
    )
    return join_ads_to_sales(folder.ads(settings), sales).select(
        "date",
        *AD_GROUP_KEY,
        *TAG_PAIR,
        "clicks",
        "cost_rub",
        "sales_medium",
        *SALES_MEASURES
    )


def ads_campaign_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return traffic and unrounded spend per day, source and campaign."""
    return aggregate_campaign_days(DataFolder(spark, data_dir).ads(settings))


def crm_sales_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return orders, revenue and customers per day, channel, medium and attributed campaign."""
    return daily_sales(DataFolder(spark, data_dir).orders(), settings)


def crm_sales_by_raw_tag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily sales per raw order tag, attributing each group by its first order."""
    return sales_by_raw_tag(DataFolder(spark, data_dir).orders(), settings)


def _recent_ads_and_sales(
    folder: DataFolder, as_of: date, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    is_recent = col("date") >= settings.refresh_start(as_of)
    return folder.ads(settings).filter(is_recent), daily_sales(
        folder.orders(), settings
    ).filter(is_recent)
