"""Approximate queries over a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adledger.scratch import scratch_path
from adledger.settings import AS_OF, DEFAULT_SETTINGS, HISTORY_START, Settings
from adledger.sketches import heavy_hitters, overlap, prices, reach
from adledger.sources.folder import DataFolder


def approx_customers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customers per channel by week, month and overall from persisted daily sketches."""
    orders = DataFolder(spark, data_dir).orders()
    sketches = reach.store_daily_sketches(orders, scratch_path(spark, "daily-sketches"))
    return reach.customers_per_period(sketches)


def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = AS_OF,
    window_days: int = 30,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate active customers per day and paid channel over a trailing window."""
    sketches = reach.daily_sketches(DataFolder(spark, data_dir).orders())
    return reach.trailing_customers(sketches, start, end, window_days, settings)


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of channels."""
    return overlap.estimate_channel_overlap(DataFolder(spark, data_dir).orders())


def approx_cpc_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate monthly cost-per-click percentiles for each platform."""
    return prices.click_price_percentiles(DataFolder(spark, data_dir).ads(settings))


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find heavy hitters, such as shared accounts and dealers, that skew customer metrics."""
    return heavy_hitters.find_frequent_customers(
        DataFolder(spark, data_dir).orders(), min_share
    )
