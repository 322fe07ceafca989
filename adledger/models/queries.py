"""Query entry points that load a data folder and fit models to it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adledger.models import (
    ad_tags,
    channel_chain,
    conversions,
    forecast,
    incrementality,
    lifetime_value,
    media_mix,
    nowcast,
    repeat_purchase,
    response,
    segments,
    significance,
)
from adledger.schemas import CAMPAIGN_RULES
from adledger.settings import (
    AS_OF,
    DEFAULT_SETTINGS,
    HISTORY_START,
    LAST_FULL_DAY,
    Settings,
)
from adledger.sources.folder import DataFolder


def adstock_spend(
    spark: SparkSession,
    data_dir: str,
    decay: float = 0.5,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each campaign's adstock: its spend carried forward with daily decay."""
    return media_mix.campaign_adstock(DataFolder(spark, data_dir).ads(settings), decay)


def marketing_mix_model(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = LAST_FULL_DAY,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate how daily revenue responds to each platform's spend, without relying on tags."""
    data = DataFolder(spark, data_dir)
    return media_mix.fit_media_mix(data.ads(settings), data.orders(), start, end)


def campaign_incremental_revenue(
    spark: SparkSession,
    data_dir: str,
    start: date = date.min,
    end: date = date.max,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate each campaign's incremental revenue, with lower and upper bounds."""
    data = DataFolder(spark, data_dir)
    ads, orders = data.ads(settings), data.orders()
    return incrementality.incremental_revenue(
        ads, orders, start, end, settings=settings
    )


def spend_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a response curve per campaign to estimate the elasticity of clicks to spend."""
    return response.response_curves(DataFolder(spark, data_dir).ads(settings)).drop(
        "current_cost"
    )


def budget_reallocation(
    spark: SparkSession,
    data_dir: str,
    max_factor: float = 2.0,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the daily campaign budgets that maximize clicks for the same total spend."""
    curves = response.response_curves(DataFolder(spark, data_dir).ads(settings))
    return response.reallocate_budget(curves, max_factor)


def channel_chain_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each channel's expected revenue from an order and all subsequent orders."""
    return channel_chain.compute_chain_values(
        DataFolder(spark, data_dir).orders(), settings
    )


def predict_conversions(
    spark: SparkSession, data_dir: str, since: date = date(2025, 6, 11)
) -> DataFrame:
    """Predict each recent ad's conversions from its clicks and historical data."""
    return conversions.predict(DataFolder(spark, data_dir).ads(), since)


def forecast_revenue(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 6, 1),
    days: int = 28,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast daily revenue for each paid channel and campaign tag."""
    orders = DataFolder(spark, data_dir).orders()
    return forecast.revenue_forecast(orders, start, days, settings=settings)


def revenue_nowcast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 28
) -> DataFrame:
    """Estimate final revenue for each recent day, accounting for late-arriving orders."""
    return nowcast.nowcast_revenue(DataFolder(spark, data_dir).orders(), as_of, days)


def ad_group_comparison(
    spark: SparkSession,
    data_dir: str,
    start: date = date.min,
    end: date = date.max,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Test whether each ad group converts significantly better or worse than its campaign."""
    ads = DataFolder(spark, data_dir).ads()
    return significance.compare_ad_groups(ads, start, end, false_discovery_rate)


def infer_ad_tags(
    spark: SparkSession, data_dir: str, since: date = date(2025, 3, 1)
) -> DataFrame:
    """Infer a campaign tag for each new ad group, training on the names of earlier ad groups."""
    data = DataFolder(spark, data_dir)
    return ad_tags.infer_tags(data.feed_rows(), data.read(CAMPAIGN_RULES), since)


def repeat_purchase_score(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 4, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each customer's repeat purchase probability, for use in retargeting."""
    return repeat_purchase.predict_repeat_purchases(
        DataFolder(spark, data_dir).orders(), start, horizon_days
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(DataFolder(spark, data_dir).orders(), as_of)


def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    annual_discount: float = 0.1,
) -> DataFrame:
    """Estimate each customer's revenue over the next 90 days and their remaining lifetime."""
    orders = DataFolder(spark, data_dir).orders()
    return lifetime_value.estimate_lifetime_values(orders, as_of, annual_discount)


def channel_acquisition_ceiling(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, margin_percent: int = 30
) -> DataFrame:
    """Compute each channel's maximum acquisition cost from its customers' lifetime value."""
    lifetime_values = customer_lifetime_value(spark, data_dir, as_of)
    return lifetime_value.compute_max_acquisition_costs(lifetime_values, margin_percent)
