"""Customer analytics queries over a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adledger.customers import acquisition, business_keys, counts, reorders, rfm
from adledger.settings import AS_OF, DEFAULT_SETTINGS, Settings
from adledger.sources.folder import DataFolder


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct customer counts per channel by day, week, month and overall."""
    return counts.count_customers_per_period(DataFolder(spark, data_dir).orders())


def category_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of product categories purchased by the same customers."""
    return counts.compute_cross_sell(DataFolder(spark, data_dir).orders())


def customer_acquisition_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly customer acquisition cost and first-90-day revenue per paid channel."""
    data = DataFolder(spark, data_dir)
    return acquisition.compute_acquisition_cost(
        data.ads(settings), data.orders(), settings
    )


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue of monthly cohorts by acquisition channel."""
    return acquisition.build_cohorts(DataFolder(spark, data_dir).orders())


def channel_payback(
    spark: SparkSession,
    data_dir: str,
    margin_percent: int = 30,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the ad spend payback period in months for each channel's monthly cohorts."""
    data = DataFolder(spark, data_dir)
    return acquisition.compute_payback(
        data.ads(settings), data.orders(), margin_percent
    )


def time_to_second_order(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the cumulative reorder rate per acquisition channel and week since first order."""
    return reorders.compute_reorder_curves(DataFolder(spark, data_dir).orders(), as_of)


def rfm_scores(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value."""
    return rfm.compute_rfm_scores(DataFolder(spark, data_dir).orders(), as_of)


def format_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a standardized daily order number and customer key to every order row."""
    order_cols = ("order_id", "customer_id", "order_date", "received_at")
    return business_keys.with_business_keys(
        DataFolder(spark, data_dir).orders().select(*order_cols)
    )
